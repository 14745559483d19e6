"""Document fingerprints: how often a text uses each bucket of byte triplets, as quartiles.

Every three adjacent bytes are hashed to one of ``BUCKETS`` buckets. The digest holds the
quartile of each bucket's count and the text's length, both coarse, so that a small edit
changes few of them. The difference of two digests is the sum of their quartile and length
differences, bounded by what unrelated texts differ by.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.batches import use_small_batches
from strata.llm.runs import as_bytes, chunks, joined
from strata.session import table

BUCKETS = 256
#: Mean difference of two independent quartiles (0 to 3).
UNRELATED = 1.25
#: Lengths are told apart in steps of this ratio.
LENGTH_STEP = 1.1

_SPREAD = np.uint32(0x9E3779B1)
_LOWEST_ID = -(1 << 63)


def _quartiles(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Quartile (0 to 3) of every bucket's count, a row per text."""
    texts = len(bounds) - 1
    counts = np.zeros(texts * BUCKETS, np.int64)
    if len(data) > 2:
        wide = data.astype(np.uint32)
        triplets = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
        bucket = (triplets * _SPREAD >> np.uint32(24)).astype(np.int64)
        owner = np.repeat(np.arange(texts), np.diff(bounds))
        whole = owner[:-2] == owner[2:]
        counts = np.bincount(owner[:-2][whole] * BUCKETS + bucket[whole],
                             minlength=texts * BUCKETS)
    counts = counts.reshape(texts, BUCKETS)
    limits = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
    return (counts[:, :, None] > limits[:, None, :]).sum(2).astype(np.uint8)


def digests(texts: list[str | None]) -> list[str]:
    """The fingerprint of each whole text: two hex digits for its length, then the quartiles."""
    raw = as_bytes(texts)
    out: list[str] = []
    for start, end in chunks(raw):
        data, bounds = joined(raw[start:end])
        four = _quartiles(data, bounds).reshape(end - start, -1, 4)
        packed = (four << np.array([0, 2, 4, 6], np.uint8)).sum(2, dtype=np.uint8)
        length = np.minimum(np.log1p(np.diff(bounds)) / np.log(LENGTH_STEP), 255).astype(np.uint8)
        out += [row.tobytes().hex() for row in np.column_stack([length, packed])]
    return out


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """From 1 for equal fingerprints to 0 for those that differ as much as unrelated texts do."""
    a, b = (np.frombuffer(bytes.fromhex("".join(side)), np.uint8).reshape(len(side), -1)
            for side in (left, right))
    apart = np.abs(a[:, 0].astype(np.int64) - b[:, 0])
    for shift in (0, 2, 4, 6):
        x, y = (side[:, 1:] >> np.uint8(shift) & np.uint8(3) for side in (a, b))
        apart += np.abs(x.astype(np.int64) - y).sum(1)
    return 1 - np.minimum(apart / (UNRELATED * BUCKETS), 1)


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of a text column; null counts as empty."""
    return pd.Series(digests(texts.tolist()), dtype=object)


@F.pandas_udf(T.DoubleType())
def fingerprint_likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Likeness (0 to 1) of two fingerprint columns, neither null."""
    return pd.Series(likeness(left.tolist(), right.tolist()), dtype=float)


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add next_<column>: the value in the document of the next smaller doc_id.

    After the smallest doc_id comes the greatest. Ids are cut into ranges at evenly
    spread quantiles, a few per shuffle partition. The first document of each range is
    copied behind the range before it, so that every range is complete in itself and
    each document is shuffled once. Repeated ids are ordered by their columns, and null
    ids come last.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.withColumn("_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST_ID)))
    shares = [(i + 1) / ranges for i in range(ranges)]
    firsts = keyed.agg(F.percentile_approx("_key", shares, 100 * ranges)).first()[0] or []
    firsts = F.lit(sorted(set(firsts), reverse=True)).cast("array<long>")
    place = F.size(F.filter(firsts, lambda first: first >= F.col("_key"))) - 1
    before = F.pmod(place - 1, F.greatest(F.size(firsts), F.lit(1)))
    own = F.struct(place.alias("range"), F.lit(False).alias("copy"))
    copy = F.struct(before.alias("range"), F.lit(True).alias("copy"))
    copies = F.when(F.array_contains(firsts, F.col("_key")), F.array(own, copy)).otherwise(
        F.array(own))
    order = Window.partitionBy("_at.range").orderBy("_at.copy", F.desc("_key"), *columns)
    return (keyed.withColumn("_at", F.explode(copies))
            .select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where("NOT _at.copy").drop("_at", "_key"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all ``documents``, and how they respond to an edit.

    The edit replaces the last third of a text by the beginning of the next document,
    by falling doc_id. Returns the text's length in characters, the edited text's
    checksum, both fingerprints, and the likeness of the text's fingerprint to that of
    the edited text and of the next document. Null texts count as empty.
    """
    use_small_batches(spark)
    docs = (table(spark, tables_dir, "documents")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("fingerprint", fingerprint("text")))
    replaced = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - replaced),
                      F.substring("next_text", F.lit(1), replaced))
    return (with_next_document(docs, ["text", "fingerprint"])
            .select("doc_id", F.length("text").cast("long").alias("n_chars"),
                    edited.alias("edited"), "fingerprint", "next_fingerprint")
            .withColumn("edited_fingerprint", fingerprint("edited"))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    "fingerprint", "edited_fingerprint",
                    fingerprint_likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                    fingerprint_likeness("fingerprint", "next_fingerprint").alias("near_next")))
