"""State history as a stream: exactly-once ingest by month, dedup, running counts.

All queries run with ``trigger(availableNow=True)``: they process what is
available and stop, and their checkpoint lets a later run resume where the
previous one stopped. Batches are added under their own names (see
:mod:`strata.sinks.batches`), so a restart adds no row twice and loses none.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.capture import LOG_COLUMNS, MONTH, SERVER, month_tag
from strata.sinks.batches import publish_batch
from strata.sinks.maintenance import in_partitions, partition_values


def single_file_source(path: str) -> str:
    """A glob matching exactly one file, for stream sources that need a pattern."""
    head, _, name = path.rstrip("/").rpartition("/")
    if "." not in name:
        return path
    stem, _, ext = name.rpartition(".")
    return f"{head}/{stem}[.]{ext}"


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_each_batch(stream: DataFrame, dst: str, checkpoint: str,
                       new_rows: Callable[[DataFrame], DataFrame]) -> None:
    """Add ``new_rows(batch)`` of every batch to the month-partitioned ``dst``, exactly once.

    A batch is named by its query and number, which the checkpoint keeps, so a batch that
    is repeated after a failure is not added again.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        publish_batch(new_rows(batch), dst, [MONTH], f"stream-{query}-{batch_id}")

    _run(stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())


def ingest_stream(spark: SparkSession, source: str, dst: str, checkpoint: str,
                  schema: T.StructType, max_files_per_trigger: int | None = None) -> None:
    """Tag each entry with its month and append it to a month-partitioned archive.

    ``dst`` may hold earlier captures; they stay readable beside the new rows.
    """
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    _append_each_batch(stream.select(*LOG_COLUMNS, month_tag().alias(MONTH)), dst, checkpoint,
                       lambda batch: batch)


def _missing_in(archive: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row of ``batch`` for each of its ``keys`` that ``archive`` lacks."""
    new = batch.dropDuplicates(list(keys))
    return new if archive is None else new.join(archive.select(*keys), list(keys), "left_anti")


def archive_stream(spark: SparkSession, source: str, dst: str, checkpoint: str,
                   schema: T.StructType, keys: Sequence[str] = ("state_history_id",),
                   same_month: bool = False, max_files_per_trigger: int | None = None) -> None:
    """Add every entry that the archive at ``dst`` lacks, late ones to their own month.

    Entries are compared by ``keys`` with the whole archive, of which only these columns
    are read. If a key always comes with the same time, ``same_month`` compares just the
    months that a batch touches. Neither a restart nor a second stream over the same
    history adds an entry again.
    """
    def missing(batch: DataFrame) -> DataFrame:
        if not partition_values(batch.sparkSession, dst, MONTH):
            return _missing_in(None, batch, keys)
        archive = batch.sparkSession.read.schema(stored_type).parquet(dst)
        if same_month:
            months = [r[0] for r in batch.select(MONTH).distinct().collect()]
            archive = archive.where(in_partitions(MONTH, months))
        return _missing_in(archive, batch, keys)

    stored_type = T.StructType([*[schema[c] for c in LOG_COLUMNS],
                                T.StructField(MONTH, T.StringType())])
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    _append_each_batch(stream.select(*LOG_COLUMNS, month_tag().alias(MONTH)), dst, checkpoint,
                       missing)


def dedup_to_folder(spark: SparkSession, source: str, dst: str, checkpoint: str,
                    schema: T.StructType, keys: Sequence[str] = ("state_history_id",),
                    max_files_per_trigger: int | None = None) -> None:
    """Append each entry to ``dst`` the first time it arrives, however late that is.

    An entry fetched again has the same time text, hence the same month, so each batch is
    compared with what is stored for the months it touches; entries without a time have a
    month of their own.
    """
    archive_stream(spark, source, dst, checkpoint, schema, keys, True, max_files_per_trigger)


def month_counts_stream(spark: SparkSession, source: str, dst: str, checkpoint: str,
                        schema: T.StructType, max_files_per_trigger: int | None = None) -> None:
    """Running entries per (server, month); each batch replaces the stored result.

    Complete output mode keeps the counts in the checkpointed state, so late
    entries count in their own month and a restart continues the totals.
    """
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    counts = stream.groupBy(SERVER, month_tag().alias(MONTH)).agg(
        F.count(F.lit(1)).alias("entries"))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(dst)

    _run(counts.writeStream.outputMode("complete").foreachBatch(replace)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
