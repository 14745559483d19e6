"""How many texts a task hands to Python at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def use_small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Lower the session's Arrow batches to ``rows``, unless they are smaller already.

    Documents can be long, and Spark's default of 10,000 rows would hold that many
    of them several times over in each Python worker. Results don't depend on it.
    """
    if not 0 < int(spark.conf.get(_ROWS)) <= rows:
        spark.conf.set(_ROWS, str(rows))
