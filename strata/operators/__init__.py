"""DataFrame → DataFrame operators, usable with ``DataFrame.transform``."""

from strata.operators.aggregates import (
    column_moments, count_where, distinct_values, drop_duplicate_rows, grouped_share,
    high_water_mark, mean_of_sums, partition_counts,
)
from strata.operators.filters import (
    between, exclude_prefixes, filter_between, filter_equals, filter_in, filter_not_null,
    not_prefixed, run_sql, since_anchor, tag_source_month, trailing_days,
)
from strata.operators.joins import (
    anti_join, find_references, full_join, join_back, join_calendar,
    left_join_mapped, left_lookups, right_join_distinct, semi_join,
)
from strata.operators.quality import batch_verdicts, check_schema, gate_batches
from strata.operators.windows import (
    first_per_key, positions, range_aggregate, range_counts, range_max, range_sum, range_counts_then_max, rolling_count,
    rolling_count_by,
    rolling_count_then_max, sequential_split, standard_scale,
)

__all__ = [name for name in dir() if not name.startswith("_")]
