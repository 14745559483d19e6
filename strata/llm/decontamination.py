"""Benchmark passages in training documents, found by spaced seeds.

A seed is a hash of some words of an eight-word window; a mask says which words
it ignores. A document and a benchmark item that share a seed are compared word
by word in that window, so single replaced words neither hide a passage nor
count as equal. Only windows in line with each other add up: equal words that stand
elsewhere in the document, or in another order, are no passage. Items shorter than a
window are found by a hash of all their words.
Everything is Spark expressions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.word_rows import word_rows
from strata.session import table

WINDOW = 8
#: The words of a window that each seed reads.
MASKS = ((0, 1, 3, 4, 7), (0, 2, 3, 6, 7), (0, 1, 2, 5, 7))
#: Benchmark windows that are sent to every task at a time, about 100 bytes each.
BLOCK_WINDOWS = 200_000


def _seeds(rows: DataFrame, lengths: list[int], items: bool = False) -> DataFrame:
    """Windows with their seeds: one for each mask if full, one for each run of ``lengths`` words.

    Of ``items``, only whole texts are such runs.
    """
    seeds = [F.when(F.col(f"w{WINDOW - 1}").isNotNull(),
                    F.xxhash64(F.lit(i), *[F.col(f"w{k}") for k in mask]))
             for i, mask in enumerate(MASKS)]
    for n in lengths:
        is_run = F.col(f"w{n - 1}").isNotNull()
        if items:
            is_run &= (F.col("place") == 0) & F.col(f"w{n}").isNull()
        seeds.append(F.when(is_run, F.xxhash64(F.lit(-n), *[F.col(f"w{k}") for k in range(n)])))
    return (rows.where(F.col(f"w{min([*lengths, WINDOW]) - 1}").isNotNull())
            .withColumn("seed", F.explode(F.array(*seeds))).where("seed IS NOT NULL"))


def benchmark_overlaps(docs: DataFrame, items: DataFrame, words: int = 13,
                       share: float = 0.8) -> DataFrame:
    """Documents (doc_id, text) that hold a passage of an item (item_id, text).

    Returns doc_id, item_id, ``matched`` and ``item_words``, for pairs with at least
    ``words`` matched, or ``share`` of a shorter item. ``matched`` counts the words that
    are equal in windows that share a seed, where the item is laid over one place of the
    document; the best place counts. Items of fewer than eight words match where all of
    their words stand in a row; null and empty texts match nothing. Rows with the same
    doc_id or item_id count as one document or item. All windows of the items are
    compared with all documents, in blocks of bounded size.
    """
    windows = word_rows(items.select("item_id", "text"), "item_id", WINDOW)
    sizes = windows.groupBy("item_id").agg((F.max("place") + 1).alias("item_words"))
    length = sum(F.col(f"w{k}").isNotNull().cast("int") for k in range(WINDOW))
    short = windows.where("place = 0").select(length.alias("n")).where(F.col("n") < WINDOW)
    lengths = sorted(r.n for r in short.distinct().collect())
    seeds = _seeds(windows, lengths, items=True).select(
        "seed", "item_id", F.col("place").alias("item_place"),
        *[F.col(f"w{k}").alias(f"i{k}") for k in range(WINDOW)])
    blocks = -(-seeds.count() // (BLOCK_WINDOWS * len(MASKS))) or 1
    rows = _seeds(word_rows(docs.select("doc_id", "text"), "doc_id", WINDOW), lengths)
    equal = F.array(*[F.when(F.col(f"w{k}") == F.col(f"i{k}"), F.col("item_place") + k)
                      for k in range(WINDOW)])
    hits = [
        rows.join(F.broadcast(seeds.where(F.pmod(F.xxhash64("seed"), F.lit(blocks)) == block)),
                  "seed")
        .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift"),
                equal.alias("places"))
        for block in range(blocks)]
    found = (reduce(DataFrame.union, hits).distinct()
             .select("doc_id", "item_id", "shift", F.explode("places").alias("place"))
             .groupBy("doc_id", "item_id", "shift")
             .agg(F.count_distinct("place").alias("matched"))
             .groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched")))
    enough = F.least(F.lit(words), F.ceil(F.col("item_words") * share))
    return (found.join(sizes, found.item_id.eqNullSafe(sizes.item_id)).drop(sizes.item_id)
            .where(F.col("matched") >= enough))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` that holds a passage of ``benchmark``, with the item."""
    return benchmark_overlaps(table(spark, tables_dir, "documents"),
                              table(spark, tables_dir, "benchmark"))
