"""Packing of tokenized documents into training sequences of a fixed size.

The lengths of all pieces form a histogram with one entry per possible length.
Patterns of one to three lengths that fill a sequence exactly are fitted to it
by non-negative least squares: the fitted weight of a pattern says how often to
repeat it. Weights are rounded within what the histogram holds, and the pieces
left over are packed best fit first. All of this is planned on the histogram,
whose size depends on the capacity alone; Spark then deals the pieces to the
planned places by their rank among those of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import use_small_batches
from strata.llm.encoding import text_encoder, tokenizer_path
from strata.session import table, work_dir

_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int,
                  id_type: str = "<u4") -> DataFrame:
    """Token ids of every document (doc_id, text), longer ones cut into pieces of ``capacity``.

    Returns doc_id, piece, start, length and ids, as the bytes of numpy's ``id_type``:
    little-endian and unsigned, with 32 bits, or 16 if the vocabulary allows.
    ``end_id`` closes each document; a null text is only that. The first piece of
    a longer document takes the remainder, so all others are full.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at:at + 500]
                held: list[tuple] = []
                for key, ids in zip(rows["doc_id"].astype("Int64"),
                                    encoder.encode(rows["text"].tolist())):
                    ids = np.append(ids, end_id).astype(id_type)
                    first = len(ids) % capacity or capacity
                    bounds = [0, *range(first, len(ids) + 1, capacity)]
                    held += [(key, n, a, b - a, ids[a:b].tobytes())
                             for n, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                yield pd.DataFrame(held, columns=["doc_id", "piece", "start", "length", "ids"]
                                   ).astype({"doc_id": "Int64"})

    use_small_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInPandas(pieces, _PIECES)


def full_patterns(capacity: int) -> np.ndarray:
    """Every way to fill a sequence with one to three lengths, longest first, 0 for none."""
    longest = np.arange(-(-capacity // 3), capacity + 1)
    out = []
    for a in longest:
        rest = capacity - a
        b = np.arange(-(-rest // 2), min(a, rest) + 1)
        out.append(np.stack([np.full(len(b), a), b, rest - b], 1))
    return np.concatenate(out)


def fit_patterns(histogram: np.ndarray, patterns: np.ndarray, rounds: int = 60,
                 added: int = 96) -> np.ndarray:
    """Weights >= 0 of patterns whose lengths together come nearest to the histogram.

    An active-set method: each round admits the patterns that would lower the
    squared error most, solves for the admitted ones, and removes those whose
    weight would fall below zero. It ends when no pattern helps, or after
    ``rounds``; what is not fitted by then is left to the residual packing.
    """
    target = histogram.astype(float)
    scale = max(target.max(), 1.0)
    target = target / scale
    size = len(target)

    def columns(chosen: np.ndarray) -> np.ndarray:
        matrix = np.zeros((size, len(chosen)))
        for slot in range(patterns.shape[1]):
            np.add.at(matrix, (patterns[chosen, slot], np.arange(len(chosen))), 1.0)
        matrix[0] = 0
        return matrix

    weights = np.zeros(len(patterns))
    target[0] = 0
    for _ in range(rounds):
        active = np.flatnonzero(weights > 0)
        error = target - (columns(active) @ weights[active] if len(active) else 0)
        gain = np.where(patterns > 0, error[patterns], 0).sum(1)
        gain[active] = 0
        order = np.argsort(-gain, kind="stable")[: added * 8]
        used: set[int] = set()
        chosen = []
        for p in order[gain[order] > 1e-6]:
            lengths = set(patterns[p].tolist()) - {0}
            if not used & lengths:
                chosen.append(p)
                used |= lengths
            if len(chosen) == added:
                break
        if not chosen:
            break
        active = np.concatenate([active, np.array(chosen)])
        while len(active):
            matrix = columns(active)
            gram = matrix.T @ matrix + 1e-9 * np.eye(len(active))
            solved = np.linalg.solve(gram, matrix.T @ target)
            if (solved > 0).all():
                break
            active, solved = active[solved > 0], solved[solved > 0]
        weights[:] = 0
        weights[active] = solved if len(active) else 0
    return weights * scale


def best_fit(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Sequences for a histogram of lengths: longest first, each to the fullest open one it fits.

    Equal sequences are handled together, so the work follows the number of
    lengths, not of pieces. Returns (lengths, how many such sequences).
    """
    capacity = len(histogram) - 1
    open_: dict[int, list[tuple[list[int], int]]] = {capacity: []}
    for length in range(capacity, 0, -1):
        left = int(histogram[length])
        for room in sorted(r for r in open_ if r >= length and r < capacity):
            each, groups = room // length, open_.pop(room)
            while groups:
                lengths, count = groups.pop()
                full = min(count, left // each)
                last = min(left - full * each, each) if full < count else 0
                for n, times in ((full, each), (1 if last else 0, last),
                                 (count - full - bool(last), 0)):
                    if n:
                        open_.setdefault(room - times * length, []).append(
                            (lengths + [length] * times, n))
                left -= full * each + last
                if not left:
                    break
            if groups:
                open_.setdefault(room, []).extend(groups)
            if not left:
                break
        each = capacity // length
        for n, times in ((left // each, each), (1 if left % each else 0, left % each)):
            if n:
                open_.setdefault(capacity - times * length, []).append(([length] * times, n))
    return [group for groups in open_.values() for group in groups]


def plan_sequences(histogram: np.ndarray) -> pd.DataFrame:
    """Places for all pieces of a histogram (entry n: how many have length n; entry 0 is unused).

    Each row sends the pieces of one length with ranks ``first`` to ``last`` to
    sequences ``sequence``, ``sequence`` + 1, ... at ``offset``.
    """
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    patterns = full_patterns(len(left) - 1)
    weights = fit_patterns(left, patterns)
    groups: list[tuple[list[int], int]] = []
    for p in np.argsort(-weights, kind="stable")[: int((weights > 0).sum())]:
        lengths, times = np.unique(patterns[p][patterns[p] > 0], return_counts=True)
        count = min(int(np.rint(weights[p])), int((left[lengths] // times).min()))
        if count > 0:
            left[lengths] -= count * times
            groups.append((patterns[p][patterns[p] > 0].tolist(), count))
    groups += best_fit(left)
    rows, next_rank, sequence = [], np.zeros(len(left), np.int64), 0
    for lengths, count in groups:
        offset = 0
        for length in lengths:
            first = int(next_rank[length])
            rows.append((length, first, first + count - 1, sequence, offset))
            next_rank[length] += count
            offset += length
        sequence += count
    return pd.DataFrame(rows, columns=["length", "first", "last", "sequence", "offset"],
                        dtype="int64")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece (``length`` from 1 to ``capacity``) a ``sequence_id`` and an ``offset``.

    Other columns are kept. The pieces are numbered and stored once in the work folder,
    so that ranks hold when tasks are repeated. Ranks are counted within the pieces of a
    length that one task wrote (``_part``), so no length is gathered in one place. No
    pieces give no rows.
    """
    spark = pieces.sparkSession
    path = work_dir(spark, "packing")
    pieces.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    # The number's upper bits, above 33, are those of the task.
    stored = spark.read.parquet(path).withColumn("_part", F.shiftright("_row", 33))
    counts = stored.groupBy("length", "_part").agg(F.count("*").alias("n"))
    before = (Window.partitionBy("length").orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("length", "_part",
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        histogram[length] = n
    # An Arrow table becomes rows without further Python workers, which would stay in memory.
    plan = spark.createDataFrame(pa.Table.from_pandas(plan_sequences(histogram),
                                                      preserve_index=False))
    place = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1
    return (stored.withColumn("_rank", place).join(starts, ["length", "_part"])
            .withColumn("_rank", F.col("_rank") + F.col("_before"))
            .join(F.broadcast(plan), "length")  # its size depends on the capacity alone
            .where(F.col("_rank").between(F.col("first"), F.col("last")))
            .withColumn("sequence_id", F.col("sequence") + F.col("_rank") - F.col("first"))
            .select(*pieces.columns, "sequence_id", "offset"))


def packed_documents(spark: SparkSession, tables_dir: str, capacity: int = 1024,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document of ``documents`` stands, with a checksum of its ids."""
    pieces = cut_documents(table(spark, tables_dir, "documents"),
                           tokenizer_path("byte_bpe_50k.json", tokenizer_dir), 2, capacity)
    narrow = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(narrow, capacity)
