"""A corpus as files of token ids, each a wavelet matrix of many documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import use_small_batches
from strata.llm.encoding import text_encoder, tokenizer_path
from strata.llm.wavelet import WaveletMatrix
from strata.session import table, work_dir

FILE_TOKENS = 1_000_000

_FILES = ("part int, number int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
          "matrix binary")
_DOCUMENTS = "part int, number int, doc_id long, place long, n_tokens long, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      file_tokens: int = FILE_TOKENS) -> None:
    """Write ``docs`` (doc_id, text) as token files in ascending order of doc_id.

    Tasks take ranges of doc_id and close a file once it holds ``file_tokens``
    ids; a document is never split, so its length adds to that bound. Each file
    is one Parquet row: the documents' ids and lengths, and the compressed
    wavelet matrix. ``end_id`` follows every document; a null text is only that.
    A null doc_id comes first; equal doc_ids keep a row each, ordered by text.
    """

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_file)
        part, number = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        held: list[np.ndarray] = []

        def close() -> pd.DataFrame:
            ids = np.concatenate(held)
            return pd.DataFrame({
                "part": [part], "number": [number], "n_tokens": [len(ids)],
                "doc_ids": [list(doc_ids)], "doc_tokens": [[len(x) for x in held]],
                "matrix": [WaveletMatrix.build(ids).to_bytes()]})

        size = 0
        for batch in batches:
            keys = batch["doc_id"].astype("Int64")
            for start in range(0, len(batch), 500):
                texts = batch["text"].iloc[start:start + 500].tolist()
                for key, ids in zip(keys.iloc[start:start + 500], encoder.encode(texts)):
                    doc_ids.append(None if key is pd.NA else int(key))
                    held.append(np.append(ids, np.uint32(end_id)))
                    size += len(held[-1])
                    if size >= file_tokens:
                        yield close()
                        number, size = number + 1, 0
                        doc_ids.clear()
                        held.clear()
        if held:
            yield close()

    use_small_batches(docs.sparkSession)
    (docs.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInPandas(files, _FILES)
     .write.option("maxRecordsPerFile", 1).option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: file (part, number), doc_id, place, n_tokens, ids.

    ``place`` counts the ids before the document in its file; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = WaveletMatrix.from_bytes(row.matrix).ids()
                ends = np.cumsum(row.doc_tokens)
                yield pd.DataFrame({
                    "part": row.part, "number": row.number,
                    "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids],
                                       "Int64"),
                    "place": ends - row.doc_tokens, "n_tokens": row.doc_tokens,
                    "ids": [x.tobytes() for x in np.split(ids.astype("<u4"), ends[:-1])]})

    return spark.read.schema(_FILES).parquet(path).mapInPandas(documents, _DOCUMENTS)


def token_occurrences(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """Every place of the given tokens in a folder of token files: token, doc_id, place.

    ``place`` counts the ids before it in its document. The files stay compressed: each
    looks its occurrences up in its own matrix.
    """

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                matrix = WaveletMatrix.from_bytes(row.matrix)
                starts = np.cumsum(row.doc_tokens) - row.doc_tokens
                for token in dict.fromkeys(tokens):
                    found = np.array(matrix.positions(token), np.int64)
                    doc = np.searchsorted(starts, found, "right") - 1
                    yield pd.DataFrame({
                        "token": token,
                        "doc_id": pd.array([None if pd.isna(row.doc_ids[d]) else int(row.doc_ids[d])
                                            for d in doc], "Int64"),
                        "place": found - starts[doc]})

    return spark.read.schema(_FILES).parquet(path).mapInPandas(
        places, "token long, doc_id long, place long")


def token_totals(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """How often each of the given tokens occurs in a folder of token files: token, occurrences."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["matrix"]:
                matrix = WaveletMatrix.from_bytes(content)
                yield pd.DataFrame([(t, matrix.count(t)) for t in dict.fromkeys(tokens)],
                                   columns=["token", "occurrences"])

    return (spark.read.schema(_FILES).parquet(path).select("matrix")
            .mapInPandas(counts, "token long, occurrences long")
            .groupBy("token").agg(F.sum("occurrences").alias("occurrences")))


def file_starts(spark: SparkSession, path: str) -> DataFrame:
    """Ids before each file in the whole corpus; only the files' sizes are read.

    One running sum within each part and one over the parts' totals, of which
    there are as many as the writing job had tasks.
    """
    sizes = spark.read.schema(_FILES).parquet(path).select("part", "number", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = (Window.partitionBy("part").orderBy("number")
              .rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return (sizes.join(parts, "part")
            .select("part", "number", (F.col("base") + F.coalesce(
                F.sum("n_tokens").over(within), F.lit(0))).alias("file_start")))


def document_token_ranges(spark: SparkSession, tables_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document in token files written from ``documents``."""
    path = work_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), path,
                      tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=2)
    found = read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return (found.join(file_starts(spark, path), ["part", "number"])
            .select("doc_id", (F.col("file_start") + F.col("place")).alias("start"), "n_tokens",
                    "ids_crc32"))
