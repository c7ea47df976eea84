"""Text corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Other columns
may have any name. Nothing outside this subpackage depends on it.
"""
