"""Readers and writers: raw feed tables, text folders and document targets."""

from cinestat.sources.tables import read_table, RAW_TABLES
from cinestat.sources.text import scan_text_folder

__all__ = ["read_table", "RAW_TABLES", "scan_text_folder"]
