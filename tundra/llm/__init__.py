"""Operators for preparing text corpora: deduplication, filtering, scoring and packing.

Each module holds one operator as a function of DataFrames, plus a function of
``(spark, data_dir)`` that applies it to a whole table of the data folder.  The tables are
``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text).
"""
