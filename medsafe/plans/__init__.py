"""Table-level jobs. Each module composes operators into the steps of one workflow.

Functions named after a report take ``(spark, base)``, where ``base`` is the
folder holding the input tables as ``<name>.parquet``; the rest take and return
DataFrames.
"""
