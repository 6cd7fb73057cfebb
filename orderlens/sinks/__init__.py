"""Sinks: replay-safe stored tables and the order topic."""
from orderlens.sinks.batch_folders import KeyedUpsertWriter, batch_folder, write_batch_folder
from orderlens.sinks.database import DatabaseTable

__all__ = [
    "DatabaseTable",
    "KeyedUpsertWriter",
    "batch_folder",
    "write_batch_folder",
]
