"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own general interface, and a job ``(spark, folder)`` that
applies it to the tables of a folder: quality rules, line templates, near duplicates, benchmark
contamination, licences, secrets, personal data, repeated passages, byte-level tokens and WARC
archives. Nothing else in the library depends on this package.
"""
