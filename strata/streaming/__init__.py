"""Structured Streaming jobs."""

from strata.streaming.state import (
    dedup_to_folder, ingest_stream, month_counts_stream, read_stream,
    single_file_source,
)

__all__ = ["dedup_to_folder", "ingest_stream", "month_counts_stream",
           "read_stream", "single_file_source"]
