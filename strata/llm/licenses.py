"""License notices in documents: MinHash bands retrieve candidates, exact containment decides.

Every word begins a text window of ``SHINGLES`` overlapping three-word shingles, in
documents as in templates. Four hash functions give each window a signature of four
smallest values, in two bands of two. Windows of which a share J is common collide in a
band with probability 1 - (1 - J**2)**2: 1 for equal windows, 0.44 at a half, 0.08 at a
fifth. A text that holds nine tenths of a template's shingles holds an unchanged window
of it, so every such text is retrieved. The template is then laid over the document where
they collided, and the shingles of that stretch are compared exactly.

Everything is Spark expressions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.license_notices import NOTICES
from strata.llm.word_rows import word_hashes, word_rows
from strata.session import table, work_dir

WORDS = 3
SHINGLES = 3
#: Each constant, combined with a shingle's hash by exclusive or, gives one hash function.
FUNCTIONS = (0x1B873593CC9E2D51, 0x38495AB5E6546B64, 0x7FEB352D846CA68B, 0x2545F4914F6CDD1D)
BANDS = ((0, 1), (2, 3))
#: Template windows that are sent to every task at a time, about 50 bytes each.
BLOCK_WINDOWS = 200_000


def _banded(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """``rows`` once per window size in ``sizes`` and band, with the band's ``key``."""
    shingles = [F.when(F.col(f"w{i + WORDS - 1}").isNotNull(),
                       F.xxhash64(*[F.col(f"w{i + k}") for k in range(WORDS)]))
                for i in range(SHINGLES)]
    rows = rows.where(f"w{WORDS - 1} IS NOT NULL").select(
        "*", *[s.alias(f"s{i}") for i, s in enumerate(shingles)])
    keys = []
    for size in sizes:
        def smallest(function: int) -> Column:
            return F.least(F.lit(None), *[F.col(f"s{i}").bitwiseXOR(F.lit(function))
                                          for i in range(size)])

        keys += [F.when(F.col(f"s{size - 1}").isNotNull(), F.xxhash64(
            F.lit(size), F.lit(n), *[smallest(FUNCTIONS[f]) for f in band]))
            for n, band in enumerate(BANDS)]
    return rows.withColumn("key", F.explode(F.array(*keys))).where("key IS NOT NULL")


def _with_shingles(rows: DataFrame) -> DataFrame:
    """Add ``shingles``: hashes of all three-word runs of each text, in order.

    Both steps are exploded from arrays of one, so that Spark computes them once per row
    and not again wherever they are used.
    """
    words = rows.select("*", F.explode(F.array(word_hashes(F.col("text")))).alias("_words"))
    size = F.size("_words")
    runs = F.arrays_zip(*[F.slice("_words", k + 1, size).alias(f"w{k}") for k in range(WORDS)])
    hashes = F.transform(F.slice(runs, 1, F.greatest(size - WORDS + 1, F.lit(0))),
                         lambda run: F.xxhash64(*[run[f"w{k}"] for k in range(WORDS)]))
    return words.select(*rows.columns, F.explode(F.array(hashes)).alias("shingles"))


def license_matches(docs: DataFrame, templates: DataFrame, share: float = 0.9) -> DataFrame:
    """Documents (doc_id, text) that contain license templates (template_id, license, text).

    Returns doc_id, template_id, license, ``place`` (word of the document at which the
    template begins) and ``containment``: the share of the template's distinct shingles
    that stand in one stretch of the document, a tenth longer than the template at both
    ends, at least ``share``. Each template is reported once per document, at the
    place where most of it is found. Where templates overlap, as versions of one license do, only the one with the
    most shingles found is reported.

    Letters count in either case and punctuation not at all. Null texts and those of
    fewer than three words match nothing, nor do such templates; rows with the same doc_id
    count as one document, and null ids are left out. Any number of templates is looked up,
    in blocks of bounded size.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "license-templates")
    (_with_shingles(templates.select("template_id", "license", "text"))
     .select("template_id", "license", F.size("shingles").alias("length"),
             F.array_distinct("shingles").alias("wanted")).where("length > 0").write.parquet(path))
    known = spark.read.parquet(path)
    width = SHINGLES + WORDS - 1
    lengths = known.select("template_id", "length", F.least("length", F.lit(SHINGLES)).alias("size"))
    sizes = sorted(r[0] for r in lengths.select("size").distinct().collect())
    parts = reduce(DataFrame.union, [
        _banded(word_rows(templates.select("template_id", "text"), "template_id", width)
                .join(lengths.where(F.col("size") == size), "template_id"), [size])
        for size in sizes or [SHINGLES]]).select(
        "key", "template_id", "length", F.col("place").alias("template_place"))
    blocks = -(-parts.count() // BLOCK_WINDOWS) or 1
    windows = _banded(word_rows(docs.select("doc_id", "text"), "doc_id", width), sizes or [SHINGLES])
    hits = reduce(DataFrame.union, [
        windows.join(F.broadcast(parts.where(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block)), "key")
        for block in range(blocks)])
    hits = (hits.groupBy("doc_id", "template_id", "length",
                         (F.col("place") - F.col("template_place")).alias("start"))
            .agg(F.count("*").alias("windows"))
            .groupBy("doc_id").agg(F.collect_list(F.struct("template_id", "length", "start", "windows"))
                                   .alias("hits")))

    def stretch(hit: Column) -> Column:
        slack = F.ceil(hit["length"] / 10).cast("int")
        first = F.greatest(hit["start"] - slack, F.lit(0))
        end = F.greatest(hit["start"] + hit["length"] + slack, first)
        return F.struct(*[hit[c].alias(c) for c in ("template_id", "start", "windows")],
                        F.slice(F.col("shingles"), first + 1, end - first).alias("held"))

    held = (_with_shingles(docs.select("doc_id", "text").join(hits, "doc_id"))
            .select("doc_id", F.inline(F.transform("hits", stretch))).join(known, "template_id"))
    found = F.size(F.array_intersect("held", "wanted"))
    best = (held.select("doc_id", "template_id", "license", "length", "start", "windows",
                        found.alias("found"), (found / F.size("wanted")).alias("containment"))
            .where(F.col("containment") >= share)
            .groupBy("doc_id", "template_id", "license", "length")
            .agg(F.max(F.struct("found", "windows", (-F.col("start")).alias("before"), "containment"))
                 .alias("best"))
            .select("doc_id", "template_id", "license", F.greatest(-F.col("best.before"), F.lit(0)).alias("place"), "best.containment", "best.found", "length"))
    return _largest(best)


def _largest(matches: DataFrame) -> DataFrame:
    """Matches that overlap no other match of their document with more shingles found."""
    everything = F.collect_list(F.struct("template_id", "license", "place", "containment", "found",
                                         "length"))
    rows = matches.groupBy("doc_id").agg(everything.alias("all"))

    def covered(own: Column) -> Column:
        return F.exists("all", lambda other: (
            (other["place"] < own["place"] + own["length"])
            & (own["place"] < other["place"] + other["length"])
            & ((other["found"] > own["found"]) | (other["found"] == own["found"])
               & (other["template_id"] < own["template_id"]))))

    return rows.select("doc_id", F.inline(F.filter("all", lambda own: ~covered(own)))).drop(
        "found", "length")


def notice_templates(spark: SparkSession) -> DataFrame:
    """The built-in notices as templates."""
    rows = [(i, name, text) for i, (name, text) in enumerate(NOTICES)]
    return spark.createDataFrame(rows, "template_id int, license string, text string")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in every document of ``documents``."""
    return license_matches(table(spark, tables_dir, "documents"), notice_templates(spark))
