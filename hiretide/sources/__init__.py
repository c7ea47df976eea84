"""Readers and writers for the input tables, landing folder, store, warehouse and exports."""
