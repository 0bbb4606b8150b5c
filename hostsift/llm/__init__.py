"""Operators for preparing training text: counting, fingerprinting, filtering, deduplication,
mixing and scoring of documents and web pages.

Each module holds one operator with a general interface over DataFrames and, where the result
is also offered as a report, one function of ``(spark, tables_folder)``.  Nothing else in the
library imports this package.
"""
