"""Preparation of text corpora for language-model training.

Every operator takes a table of documents (by default ``doc_id`` and ``text``) of
any size and returns a DataFrame. ``*_job(spark, tables_dir)`` functions run the
operators over ``<tables_dir>/documents.parquet``.
"""
