"""Training corpus preparation: cleaning, deduplication, tokenisation and sequence packing.

Operators take DataFrames and read the columns listed in their docstrings, such as ``doc_id`` and
``text``. :mod:`loadbay.llm.jobs` runs each operator on a directory of Parquet tables.
"""
