"""Column helpers. Every helper returns a built-in Column expression (no UDFs)."""

from strata.functions.numbers import (
    digit_bucket, interaction, log_count, pad_amount, roll_period, rounded_ratio,
    split_packed_key, threshold_label,
)
from strata.functions.text import (
    base_name, clean_context, escape_xml, fill_template, keyword_flag, name_stem,
    partition_value,
)
from strata.functions.times import (
    backfill_windows, format_time, from_epoch_ms, parse_time, run_id, to_epoch,
)

__all__ = [
    "backfill_windows", "base_name", "clean_context", "digit_bucket",
    "escape_xml", "fill_template", "format_time", "from_epoch_ms",
    "interaction", "keyword_flag", "log_count", "name_stem", "pad_amount",
    "parse_time", "partition_value", "roll_period", "rounded_ratio",
    "run_id", "split_packed_key", "threshold_label", "to_epoch",
]
