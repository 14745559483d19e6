"""The corpus pipeline stage by stage on a small invented corpus."""

import os

import corpus_pipeline
from strata.session import checkpoint_root
from tests.llm.test_texts import words

SCHEMA = "doc_id long, text string, lang string, row string, _text int"


def _corpus(spark, labelled=True):
    english, german = "the people of this town were with them and", "und das ist nicht die Stadt mit der"
    rows = []
    for i in range(60):
        text = " ".join(w for k in range(12) for w in
                        (english if i % 2 else german).split()[(i + k) % 5:] + words(i * 50 + k, 1))
        rows.append((i, text, ("en" if i % 2 else "de") if labelled else None))
    rows += [(100, rows[7][1], None), (100, rows[7][1] + " end", "en"), (101, None, "en"),
             (102, "12 34", None), (None, rows[9][1] + " more", None),
             # A made-up credential.
             (103, rows[11][1][::-1] + " the password = hunter2hunter2 of this town", "en"),
             (104, rows[12][1][::-1] + " " + " ".join(words(900, 20)), "de")]
    return spark.createDataFrame([(*r, "kept", n) for n, r in enumerate(rows)], SCHEMA)


def test_stages_keep_columns_and_take_effect(spark, scratch_dir):
    (spark.createDataFrame([(1, " ".join(words(900, 20)))], "item_id long, text string")
     .write.parquet(f"{scratch_dir}/benchmark.parquet"))
    docs = _corpus(spark)
    numbers, kept = [], docs
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = spark.createDataFrame(stage(spark, kept, scratch_dir).collect(), SCHEMA)
        assert kept.columns == docs.columns
        numbers.append({r._text for r in kept.collect()})
    known, single, clean, last = numbers
    assert not known & {62, 63} and {60, 61, 65, 66} <= known
    assert single == known - {60, 61, 64}
    assert clean == single - {66} and last == clean
    text = {r._text: r.text for r in kept.collect()}
    assert "hunter2" not in text[65] and "[secret]" in text[65]
    assert text[3] == docs.where("_text = 3").first().text


def test_unlabelled_documents_stay(spark, scratch_dir):
    docs = _corpus(spark, labelled=False).where("lang IS NULL")
    assert corpus_pipeline.known_language(spark, docs, scratch_dir).count() == docs.count()


def test_row_numbers_outlast_other_file_splits(spark, scratch_dir):
    path = os.path.join(scratch_dir, "docs")
    _corpus(spark).repartition(12).write.parquet(path)
    rows = corpus_pipeline._numbered(spark.read.parquet(path))
    before = {r._text: r.row for r in rows.select("doc._text", "row").collect()}
    setting = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "1k")
    try:
        after = {r._text: r.row for r in rows.select("row", "doc._text").collect()}
    finally:
        spark.conf.set(setting, usual)
    assert after == before and len(set(after.values())) == 67


def test_only_results_of_stages_stay(spark, scratch_dir, monkeypatch):
    _corpus(spark).write.parquet(f"{scratch_dir}/documents.parquet")
    (spark.createDataFrame([(1, " ".join(words(900, 20)))], "item_id long, text string")
     .write.parquet(f"{scratch_dir}/benchmark.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[2:3])
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    assert corpus_pipeline.run(spark, scratch_dir).count() == 66
    added = {name.rsplit("-", 1)[0] for name in set(os.listdir(root)) - before}
    assert added - {"rdd"} == {"without_benchmark"}


def test_stages_that_drop_documents_keep_no_intermediate_steps(spark, scratch_dir):
    (spark.createDataFrame([(1, " ".join(words(900, 20)))], "item_id long, text string")
     .write.parquet(f"{scratch_dir}/benchmark.parquet"))
    root = checkpoint_root(spark).removeprefix("file:")
    for stage, numbers, left in ((corpus_pipeline.without_near_copies, "near-copies", 64),
                                 (corpus_pipeline.without_benchmark, "benchmark-leaks", 66)):
        before = set(os.listdir(root))
        kept = stage(spark, _corpus(spark), scratch_dir)
        added = {name.rsplit("-", 1)[0] for name in set(os.listdir(root)) - before}
        assert added - {"rdd"} == {"numbered", numbers}
        assert kept.count() == left
