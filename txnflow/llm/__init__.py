"""Operators for large text corpora: deduplication, search, tokenization, toxicity and packing.

Every operator takes a DataFrame of documents (`doc_id`, `text`, any further
columns) and runs as Spark jobs; `queries` binds them to stored tables with
production parameters.
"""
