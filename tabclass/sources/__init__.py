"""Readers for the specimen tables and sinks for the job results."""

from tabclass.sources.tables import read_table
from tabclass.sources.sinks import write_table, write_text_lines

__all__ = ["read_table", "write_table", "write_text_lines"]
