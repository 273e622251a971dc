"""Readers for the raw airline extracts and the warehouse's sinks and stored tables."""

from skyvault.sources.raw import RAW_SCHEMAS, SOURCE_TABLES, read_raw, read_seed, source_path, stream_raw
from skyvault.sources.sinks import export_json, materialize_table, materialize_view
from skyvault.sources.tables import append_batch, stored_table, upsert_rows

__all__ = [
    "RAW_SCHEMAS", "SOURCE_TABLES", "read_raw", "read_seed", "source_path", "stream_raw", "export_json", "materialize_table",
    "materialize_view", "append_batch", "stored_table", "upsert_rows",
]
