"""Scalar SQL expression builders.

Each function takes Spark SQL expression strings and returns one. The same definition can therefore
be used in `selectExpr`, `where` and the warehouse's SQL views, and runs entirely in the JVM.
"""
