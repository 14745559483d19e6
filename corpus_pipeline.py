"""A training corpus from raw documents: five stages, each stored before the next begins.

``run(spark, tables_dir)`` reads ``documents`` and ``benchmark`` and returns packed
token sequences. Documents without a recognizable language go, one document of each
group of near copies stays, documents with benchmark passages go, secrets are
replaced, and what remains is tokenized and packed. Columns other than doc_id, text and
lang may be missing, null or more than usual; all stages but the last keep them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import use_small_batches
from strata.llm.decontamination import benchmark_overlaps
from strata.llm.encoding import tokenizer_path
from strata.llm.jaccard_join import similar_documents
from strata.llm.language_id import fit_language_model, language
from strata.llm.packing import cut_documents, pack
from strata.llm.secret_scan import redacted, train_scanner
from strata.session import passing_folders, table, work_dir

SEQUENCE_TOKENS = 1024


def _numbered(docs: DataFrame) -> DataFrame:
    """``doc``, all columns of a document, and ``row``, its number, as a doc_id may be repeated.

    They are written with their numbers and reread: numbers given anew by each scan
    would depend on how its files are split, which changes with the cores at hand.
    """
    path = work_dir(docs.sparkSession, "numbered")
    (docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
     .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


def _without(docs: DataFrame, found: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """``docs`` without the rows that ``found`` names, as doc_id.

    ``found`` gets each text with its row number as doc_id. Only the numbers it returns are
    kept; what it stores to find them takes more space than the documents and is removed.
    """
    spark, rows = docs.sparkSession, _numbered(docs)
    path = work_dir(spark, name)
    with passing_folders(spark, f"{name}-steps"):
        (found(rows.select(F.col("row").alias("doc_id"), "doc.text"))
         .select(F.col("doc_id").alias("row")).write.parquet(path))
    return rows.join(spark.read.parquet(path), "row", "left_anti").select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language is recognized; learned from the labels in ``docs``.

    Null texts and texts without a letter go. If no document has a label, there is
    nothing to recognize and all documents stay.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    use_small_batches(spark)
    return docs.where(~language(F.col("text"), model)["rejected"])


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return _without(docs, lambda texts: similar_documents(texts).where("doc_id <> component_id"),
                    "near-copies")


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no passage of ``benchmark``."""
    benchmark = table(spark, tables_dir, "benchmark")
    return _without(docs, lambda texts: benchmark_overlaps(texts, benchmark).select("doc_id").distinct(),
                    "benchmark-leaks")


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep all documents, with every secret in their texts replaced and n_chars, if any, renewed."""
    use_small_batches(spark)
    changed = docs.withColumn("text", redacted(F.col("text"), train_scanner()))
    if "n_chars" in docs.columns:
        changed = changed.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of ``SEQUENCE_TOKENS``."""
    pieces = cut_documents(docs, tokenizer_path("byte_bpe_50k.json"), 2, SEQUENCE_TOKENS,
                           id_type="<u2")
    return pack(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("known_language", known_language),
    ("without_near_copies", without_near_copies),
    ("without_benchmark", without_benchmark),
    ("without_secrets", without_secrets),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the work folder and reread.

    What a stage stores on its way is removed once its result is written.
    """
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        with passing_folders(spark, f"{name}-steps"):
            stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
