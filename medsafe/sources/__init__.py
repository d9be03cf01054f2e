"""Readers and writers: Parquet/CSV tables, adverse-event extracts, workbooks, documents."""
