"""A health payer's ingestion pipeline built on the loader: definitions, SQL, reports and audits.

Jobs that take ``(spark, data_dir)`` read the landing tables in that directory; see ``tables``.
Jobs that write tables also take an ``output_dir`` and use scratch space if it is omitted.
"""
