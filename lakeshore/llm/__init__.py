"""Operators for preparing language-model training data: search, filtering, deduplication, mixing and tokenising.

Each module holds one operator. Its general function takes DataFrames; a thin job of ``(spark, tables_folder)``
applies it to the whole ``documents``, ``embeddings`` or ``pages`` table.
"""
