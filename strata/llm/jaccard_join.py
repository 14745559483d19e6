"""Exact similarity join of documents on their word shingles.

Two documents link when the shingles they share are at least a given percentage
of all they have. Such a pair must share a shingle among the first few of each
document, whatever the order in which all shingles are ranked. Candidates are
therefore looked up under several orders, and only pairs found under every one
are verified. All orders begin with the shingles of the fewest documents, so
common passages hardly ever produce candidates.

Steps, each a Spark job over stored input:

1. Texts become sets of shingle hashes. Hashes travel to buckets, which mark those
   that several documents hold, and those come back to their documents. A
   document with too few of them can link with nothing and is done.
2. Equal sets are taken together.
3. Each set is compared with one set, the hub that it shares most leading shingles
   with. That connects nearly all members of a group without forming its pairs.
4. Pairs that share leading shingles but aren't connected yet are compared,
   unless their distances from a common hub already rule the link out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from strata.llm.batches import use_small_batches
from strata.llm.components import connected_components
from strata.llm.runs import as_bytes, chunks, hash_runs, joined, mix
from strata.session import table, work_dir

ORDERS = 3
CHUNK_BYTES = 2_000_000
#: Binary digits for a document's place in its chunk, and for a chunk's number in its task.
#: A chunk never holds more documents than an Arrow batch, which is kept to 1,000.
PLACE_BITS, CHUNK_BITS = 12, 22

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of every run of ``words`` words of each text.

    Words are split at ASCII white space, and A-Z count as a-z. A text with fewer
    words has one shingle of all of them; one without words has none.
    """
    data, bounds = joined([t.lower() for t in as_bytes(texts)])
    solid = ~_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], solid])[:-1]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.concatenate([solid[1:], [False]]) if len(solid) else solid
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    hashes = hash_runs(data, starts, ends)
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        runs += hashes[i:len(hashes) - words + 1 + i] * factors[i] if len(runs) else 0
    runs = mix(runs)
    first = np.searchsorted(starts, bounds)
    out = []
    for a, b in zip(first, first[1:]):
        if b - a >= words:
            out.append(np.unique(runs[a:b - words + 1]))
        else:
            short = (hashes[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([short], np.uint64)) if b > a else np.empty(0, np.uint64))
    return out


def _packed(values: np.ndarray) -> bytes:
    """The low 40 bits of each value."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def _unpacked(content: bytes) -> np.ndarray:
    out = np.zeros((len(content) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(content, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def _scatter(docs: DataFrame, words: int, buckets: int) -> DataFrame:
    """Shingles of runs of documents (``chunk``), dealt to buckets by their high bits.

    ``counts`` has the number of shingles of each document of the chunk. One row of
    each chunk carries ``head``: doc_id, whether it is null, and the set's size.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = TaskContext.get().partitionId() << CHUNK_BITS
        for batch in batches:
            texts = batch["text"].tolist()
            ids = batch["doc_id"].astype("Int64")
            for start, end in chunks(as_bytes(texts), CHUNK_BYTES):
                sets = shingle_sets(texts[start:end], words)
                sizes = np.array([len(s) for s in sets])
                tokens = np.concatenate(sets)
                bucket = ((tokens >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
                doc = np.repeat(np.arange(len(sets)), sizes)
                order = np.argsort(bucket, kind="stable")
                tokens, doc = tokens[order], doc[order]
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                keys = ids.iloc[start:end]
                head = np.stack([keys.fillna(0).to_numpy("int64"), keys.isna().to_numpy("int64"),
                                 sizes])
                yield pd.DataFrame({
                    "chunk": chunk, "bucket": np.arange(buckets),
                    "counts": [np.bincount(doc[a:b], minlength=len(sets)).astype("<u4").tobytes()
                               for a, b in zip(cuts, cuts[1:])],
                    "tokens": [_packed(tokens[a:b]) for a, b in zip(cuts, cuts[1:])],
                    "head": [head.tobytes() if b == chunk % buckets else None
                             for b in range(buckets)]})
                chunk += 1

    return docs.select("doc_id", "text").mapInPandas(
        rows, "chunk long, bucket int, counts binary, tokens binary, head binary")


def _keep_shared(bucket: pd.DataFrame) -> pd.DataFrame:
    """Of one bucket, the shingles that more than one document has, with a class by how many."""
    tokens = [_unpacked(t) for t in bucket["tokens"]]
    together = np.concatenate(tokens)
    _, back, holders = np.unique(together, return_inverse=True, return_counts=True)
    holders = holders[back]
    kept, counts, classes = [], [], []
    start = 0
    for part, sizes in zip(tokens, bucket["counts"]):
        sizes = np.frombuffer(sizes, "<u4")
        held = holders[start:start + len(part)]
        doc = np.repeat(np.arange(len(sizes)), sizes)[held > 1]
        kept.append(_packed(part[held > 1]))
        counts.append(np.bincount(doc, minlength=len(sizes)).astype("<u4").tobytes())
        classes.append(np.minimum(np.log2(held[held > 1]) * 8, 255).astype(np.uint8).tobytes())
        start += len(part)
    return bucket.assign(tokens=kept, counts=counts, classes=classes)


def _gather(percent: int, buckets: int):
    """Of one chunk, a row per document; those that may link get their shared shingles."""

    def documents(chunk: pd.DataFrame) -> pd.DataFrame:
        head = next(h for h in chunk["head"] if h is not None)
        ids, null, sizes = np.frombuffer(head, np.int64).reshape(3, -1)
        doc = np.concatenate([np.repeat(np.arange(len(ids)), np.frombuffer(c, "<u4"))
                              for c in chunk["counts"]])
        tokens = np.concatenate([_unpacked(t) * np.uint64(buckets) + np.uint64(b)
                                 for t, b in zip(chunk["tokens"], chunk["bucket"])])
        classes = np.concatenate([np.frombuffer(c, np.uint8) for c in chunk["classes"]])
        shared = np.bincount(doc, minlength=len(ids))
        may_link = (shared * 100 >= sizes * percent) & (sizes > 0)
        order = np.flatnonzero(may_link[doc])
        order = order[np.lexsort((tokens[order], doc[order]))]
        cuts = np.searchsorted(doc[order], np.arange(len(ids) + 1))
        held = [tokens[order[a:b]] if ok else None for a, b, ok in zip(cuts, cuts[1:], may_link)]
        return pd.DataFrame({
            "row": (int(chunk["chunk"].iloc[0]) << PLACE_BITS) + np.arange(len(ids)),
            "doc_id": pd.array(np.where(null == 1, 0, ids), "Int64").copy(),
            "no_id": null == 1, "n_shingles": sizes,
            "digest": [hashlib.blake2b(h.tobytes(), digest_size=16).digest()
                       if h is not None and len(h) == size else None
                       for h, size in zip(held, sizes)],
            "tokens": [None if h is None else h.tobytes() for h in held],
            "classes": [classes[order[a:b]].tobytes() if ok else None
                        for a, b, ok in zip(cuts, cuts[1:], may_link)]})

    return documents


def _with_leading(sets: DataFrame, percent: int) -> DataFrame:
    """Add the shingles of each set that a partner must share one of, under each order.

    A set of n may lack at most n - ceil(n * percent / 100) shingles of a partner's,
    so one more than that suffices. Shingles of no other document come first in
    every order; they use up places but aren't listed. ``leading`` has those under
    the first order, ``others`` those under each further one.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for s in batch.itertuples(index=False):
                tokens = np.frombuffer(s.tokens, np.uint64)
                classes = np.frombuffer(s.classes, np.uint8)
                places = len(tokens) + (-s.n * percent // 100) + 1
                ties = [mix(tokens + np.uint64(order << 60)) for order in range(ORDERS)]
                found.append([tokens[np.lexsort((tie, classes))[:places]].view(np.int64)
                              for tie in ties])
            yield pd.DataFrame({
                "node": batch["node"], "n": batch["n"], "tokens": batch["tokens"],
                "shared": batch["tokens"].map(len) // 8,
                "leading": [f[0] for f in found], "others": [f[1:] for f in found]})

    return sets.select("node", "n", "tokens", "classes").mapInPandas(
        rows, "node long, n long, tokens binary, shared long, leading array<long>, "
        "others array<array<long>>")


@F.pandas_udf(LongType())
def _overlap(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([
        len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64),
                           assume_unique=True)) for a, b in zip(left, right)], dtype="int64")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with their ``overlap`` and whether they ``link``.

    Pairs that share no leading shingle under one of the further orders can't
    link and are left out before their sets are compared.
    """
    side = sets.select("node", "n", "tokens", "others")
    left = side.toDF("a", "n_a", "tokens_a", "others_a")
    right = side.toDF("b", "n_b", "tokens_b", "others_b")
    meet = reduce(and_, [F.arrays_overlap(F.col("others_a")[i], F.col("others_b")[i])
                         for i in range(ORDERS - 1)])
    overlap = F.col("overlap")
    return (pairs.select("a", "b").join(left, "a").join(right, "b").where(meet)
            .select("a", "b", "n_a", "n_b", _overlap("tokens_a", "tokens_b").alias("overlap"))
            .select("a", "b", "overlap",
                    (overlap * 100 >= (F.col("n_a") + F.col("n_b") - overlap) * percent)
                    .alias("link")))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents (doc_id, text) connected by links of ``percent`` or more.

    Returns a row per row of ``docs``: doc_id, ``row`` (a number of its own),
    n_shingles and component_id, the smallest doc_id of the group. Documents
    without words link with nothing. Rows that repeat a doc_id are compared like
    any others; a null doc_id never names a group, unless all of its members lack one.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    shared = (_scatter(docs, words, buckets).groupBy("bucket").applyInPandas(
        _keep_shared, "chunk long, bucket int, counts binary, tokens binary, head binary, "
        "classes binary"))
    rows = stored(shared.groupBy("chunk").applyInPandas(
        _gather(percent, buckets), "row long, doc_id long, no_id boolean, n_shingles long, "
        "digest binary, tokens binary, classes binary"), "shingle-sets").withColumn(
            "doc_id", F.when(~F.col("no_id"), F.col("doc_id")))

    linkable = rows.where("tokens is not null")
    first = (linkable.where("digest is not null").groupBy("digest")
             .agg(F.min("row").alias("node")))
    members = stored(
        linkable.select("row", "doc_id", "digest").join(first, "digest", "left")
        .select("row", "doc_id", F.coalesce("node", "row").alias("node")), "set-members")
    sets = (rows.join(members.where("row = node").select("row", "node"), "row")
            .select("node", F.col("n_shingles").alias("n"), "tokens", "classes"))
    sets = stored(_with_leading(sets, percent), "distinct-sets")
    leading = sets.select("node", "n", "shared", F.posexplode("leading").alias("place", "token"))
    leading = leading.withColumn("place", F.col("place") + F.col("n") - F.col("shared"))

    cleanest = F.min(F.struct((F.col("n") - F.col("shared")).alias("own"), "node"))
    hubs = (leading.groupBy("token").agg(cleanest.alias("hub"), F.count("*").alias("c"))
            .where("c > 1").select("token", F.col("hub.node").alias("hub")))
    chosen = (leading.join(hubs, "token").where("node <> hub").groupBy("node", "hub")
              .agg(F.count("*").alias("votes"))
              .groupBy("node").agg(F.max_by("hub", F.struct("votes", "hub")).alias("hub")))
    near_hub = stored(_compared(chosen.toDF("a", "b"), sets, percent), "hub-links")
    joined_ = connected_components(near_hub.where("link"))

    # What is known of each set: its component so far, and its overlap with its hub.
    place = (sets.select("node").join(joined_, "node", "left")
             .join(near_hub.select(F.col("a").alias("node"), F.col("b").alias("hub"),
                                   F.col("overlap").alias("with_hub")), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    leading = leading.join(place, "node").withColumn(
        "with_hub", F.coalesce("with_hub", "shared")).withColumn(
        "hub", F.coalesce("hub", "node"))
    split = (leading.groupBy("token")
             .agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("token"))
    leading = stored(leading.join(split, "token", "left_semi"), "open-shingles")
    other = leading.select("token", *[F.col(c).alias(f"{c}_2") for c in (
        "node", "n", "shared", "place", "component", "hub", "with_hub")])
    by_hub = F.expr("CASE WHEN hub = hub_2 THEN least(with_hub, with_hub_2) "
                    "+ least(shared - with_hub, shared_2 - with_hub_2) "
                    "ELSE least(shared, shared_2) END")
    # The first shingle that two sets share, by this order, leaves them only what follows it.
    at_most = F.least(by_hub, F.expr("least(n - place, n_2 - place_2)"))
    pairs = (leading.join(other, "token").where("node < node_2 AND component <> component_2")
             .where(at_most * (100 + percent) >= (F.col("n") + F.col("n_2")) * percent)
             .select("node", "node_2").distinct())
    links = _compared(pairs.toDF("a", "b"), sets, percent)
    links = near_hub.where("link").select("a", "b").union(links.where("link").select("a", "b"))

    labels = members.join(connected_components(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (rows.select("row", "doc_id", "n_shingles")
            .join(labels.join(names, "component").select("row", "component_id"), "row", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id")))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of shingles and group of near copies of every document of ``documents``."""
    return similar_documents(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id")
