"""Sinks, catalog objects and maintenance of partitioned datasets."""

from strata.sinks.catalog import register_external, replace_table_as, replace_view, reset_database
from strata.sinks.files import (
    append_partitioned, delimited_line, overwrite_partitions, overwrite_table, write_csv,
    write_delimited, write_documents, write_jsonl,
)
from strata.sinks.maintenance import (
    compact_partitions, csv_to_parquet, dedup_partitions, fragmented_values, merge_partitions,
    partition_file_stats,
)

__all__ = [name for name in dir() if not name.startswith("_")]
