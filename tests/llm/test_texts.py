"""Document operators against the libraries, brute force and small cases. All texts are invented."""

import os
import re
from collections import defaultdict

import numpy as np
import pytest

from strata.llm import (decontamination, jaccard_join, language_id, licenses, packing, secret_scan,
                        token_files)
from strata.llm.crf import example_lines
from strata.llm.encoding import TextEncoder, tokenizer_path
from strata.llm.token_counts import PairMerger, TokenCounter, count_tokens
from strata.llm.wavelet import WaveletMatrix
from tests.conftest import tables

ODD = [None, "", " ", "a", "  a  b", "x\n\ny z", "tab\t x ", "it's, foo,.bar", "日本語 テスト é",
       "a b c", "nul\0 x", "<|endoftext|> <s> x", "word " * 3000, "a" * 4000, "ha" * 500]
TYPES = "doc_id long, text string, lang string, place int, node string, row int"


def frame(spark, texts, first=0):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(first + i, t, None, 1, "n", 2) for i, t in enumerate(texts)], TYPES)


def words(seed, n):
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(n)]


def test_encoder_equals_library():
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for text, ids in zip(ODD, TextEncoder(path).encode(ODD)):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_wavelet_matrix_answers_like_an_array():
    ids = np.random.default_rng(1).integers(0, 90, 3000)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert matrix.ids().tolist() == ids.tolist()
    assert [matrix[i] for i in range(0, 3000, 97)] == ids[::97].tolist()
    assert matrix.positions(7) == np.flatnonzero(ids == 7).tolist()
    assert matrix.count(8, 100, 2000) == (ids[100:2000] == 8).sum()
    assert matrix.count(1000) == 0
    with pytest.raises(IndexError):
        matrix[3000]


def test_wavelet_matrix_of_many_frames():
    ids = np.random.default_rng(2).integers(0, 40_000, 300_000)
    ids[::3] = 11
    content = WaveletMatrix.build(ids).to_bytes()
    matrix = WaveletMatrix.from_bytes(content)
    assert (matrix.ids() == ids).all()
    assert [matrix[i] for i in range(0, 300_000, 29_989)] == ids[::29_989].tolist()
    for token in (11, int(ids[1]), 0):
        places = np.flatnonzero(ids == token)
        assert matrix.positions(token) == places.tolist()
        assert matrix.count(token, 131_072, 299_999) == (ids[131_072:299_999] == token).sum()
    assert matrix.select(11, 77_777) == np.flatnonzero(ids == 11)[77_777]
    for size in (0, 1, 131_072, 131_073):
        matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids[:size]).to_bytes())
        assert (matrix.ids() == ids[:size]).all() and matrix.count(11) == (ids[:size] == 11).sum()
        assert matrix.positions(11) == np.flatnonzero(ids[:size] == 11).tolist()


def test_tokens_are_looked_up_in_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "files")
    token_files.write_token_files(frame(spark, ODD), path, tokenizer_path("byte_bpe_50k.json"), 2,
                                  file_tokens=100)
    texts = [[*ids.tolist(), 2] for ids in TextEncoder(tokenizer_path("byte_bpe_50k.json")).encode(ODD)]
    tokens = [2, texts[3][0], 49_999]
    expected = sorted((t, d, i) for t in tokens for d, ids in enumerate(texts)
                      for i, x in enumerate(ids) if x == t)
    found = token_files.token_occurrences(spark, path, tokens).collect()
    assert sorted(tuple(r) for r in found) == expected
    totals = {r.token: r.occurrences for r in token_files.token_totals(spark, path, tokens).collect()}
    assert totals == {t: sum(e[0] == t for e in expected) for t in tokens}


def test_token_files_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "files")
    token_files.write_token_files(frame(spark, ODD), path, tokenizer_path("byte_bpe_50k.json"), 2,
                                  file_tokens=100)
    rows = (token_files.read_token_files(spark, path)
            .join(token_files.file_starts(spark, path), ["part", "number"]).collect())
    start = 0
    for row, ids in zip(sorted(rows, key=lambda r: r.doc_id),
                        TextEncoder(tokenizer_path("byte_bpe_50k.json")).encode(ODD)):
        assert row.file_start + row.place == start
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids.tolist(), 2]
        start += row.n_tokens


def test_packing_places_every_piece_once(spark):
    pieces = packing.cut_documents(frame(spark, ODD), tokenizer_path("byte_bpe_50k.json"), 2, 64)
    rows = packing.pack(pieces, 64).collect()
    encoded = TextEncoder(tokenizer_path("byte_bpe_50k.json")).encode(ODD)
    for i, ids in enumerate(encoded):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert b"".join(r.ids for r in own) == np.append(ids, 2).astype("<u4").tobytes()
        assert all(r.length == 64 for r in own[1:])
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_packing_plan_reaches_spark_without_python_workers(spark, monkeypatch):
    from pyspark import SparkContext
    from pyspark.sql import functions as F

    def refused(*args, **kwargs):
        raise AssertionError("rows would pass through Python workers")

    pieces = spark.range(1, 30).select(F.col("id").alias("length"))
    monkeypatch.setattr(SparkContext, "parallelize", refused)
    assert packing.pack(pieces, 64).count() == 29


def test_packing_ranks_pieces_without_python_workers(spark, monkeypatch):
    from pyspark.sql import functions as F

    def refused(*args, **kwargs):
        raise AssertionError("pieces would pass through Python workers")

    pieces = spark.range(0, 300, 1, 7).select("id", (F.col("id") % 5 + 1).alias("length"))
    monkeypatch.setattr(type(pieces), "mapInPandas", refused)
    rows = packing.pack(pieces, 8).collect()
    assert sorted(r.id for r in rows) == list(range(300))
    taken = [(r.sequence_id, r.offset + i) for r in rows for i in range(r.length)]
    assert len(set(taken)) == len(taken) == 900 and max(at for _, at in taken) < 8


def test_pattern_packing_is_near_the_bound():
    histogram = np.bincount(np.random.default_rng(0).integers(1, 65, 5000), minlength=65)
    plan = packing.plan_sequences(histogram)
    used = (plan["sequence"] + plan["last"] - plan["first"]).max() + 1
    assert used <= 1.02 * (histogram * np.arange(65)).sum() / 64


def test_token_counts_equal_library(spark):
    import sentencepiece

    path = tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = [len(library.encode(t or "")) for t in ODD]
    assert TokenCounter(path).count(ODD).tolist() == expected
    rows = frame(spark, ODD).select("doc_id", count_tokens("text", path).alias("n")).collect()
    assert [r.n for r in sorted(rows)] == expected
    assert PairMerger(path).by_word


def brute_groups(texts):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(found[i:i + 5]) for i in range(len(found) - 4)}
        sets.append(runs or ({tuple(found)} if found else set()))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return [(len(s), g) for s, g in zip(sets, group)]


def test_similarity_join_equals_brute_force(spark):
    base, common = words(1, 80), words(2, 40)
    texts = [*ODD[:6], " ".join(base), " ".join(base).upper(), "a b", "A  b", "word " * 300]
    for i in range(24):
        changed = list(base)
        changed[3 * i % 80] = changed[(7 * i + 5) % 80] = f"new{i}"
        texts.append(" ".join(changed[: 80 - i]))
        texts.append(" ".join(words(50 + i, 20) + common))
    rows = jaccard_join.similar_documents(frame(spark, texts)).collect()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert [got[i] for i in range(len(texts))] == brute_groups(texts)


def test_benchmark_passages(spark):
    passage = words(3, 30)
    changed = [w if i % 9 != 4 else "other" for i, w in enumerate(passage)]
    texts = [None, "", " ".join(words(4, 50)), " ".join(words(5, 40) + passage + words(6, 40)),
             " ".join(changed), " ".join(passage[:6])]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, None), (3, "too short")],
                                  "item_id long, text string")
    found = decontamination.benchmark_overlaps(frame(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(3, 1), (4, 1)]
    assert {r.doc_id: r.matched for r in found}[3] == 30


def _aligned(doc: list[str], item: list[str]) -> int:
    """Most equal words in line that stand in eight-word windows sharing a seed, by plain loops."""
    best = {}
    for p in range(len(doc) - 7):
        for i in range(len(item) - 7):
            if any(all(doc[p + k] == item[i + k] for k in mask) for mask in decontamination.MASKS):
                best.setdefault(p - i, set()).update(
                    i + k for k in range(8) if doc[p + k] == item[i + k])
    return max(map(len, best.values()), default=0)


def test_benchmark_matches_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    item = words(3, 40)
    texts = [words(5, 300) + item[20:28] + words(6, 800) + item[4:12],  # fragments out of order
             item[10:22], item[:13], item[20:] + item[:20]]
    for _ in range(30):
        start, length = rng.integers(0, 25), rng.integers(9, 16)
        part = item[start:start + length]
        for k in rng.integers(0, length, rng.integers(0, 4)):
            part[k % len(part)] = "other"
        texts.append(words(9, 7) + part + words(10, 7) + item[:7])
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.benchmark_overlaps(frame(spark, map(" ".join, texts)), items).collect()
    expected = {i: _aligned(t, item) for i, t in enumerate(texts)}
    assert {r.doc_id: r.matched for r in found} == {i: n for i, n in expected.items() if n >= 13}
    assert 0 not in {r.doc_id for r in found} and 3 < len(found) < 33


def test_short_benchmark_items_match_exact_copies(spark):
    texts = ["so: What is the capital of France? Paris", "what is the capital", "capital of what is",
             "日本語の質問 x", "of France"]
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "日本語の質問"),
                                   (3, "of france"), (4, "")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(frame(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id, r.matched, r.item_words) for r in found) == [
        (0, 1, 6, 6), (0, 3, 2, 2), (3, 2, 1, 1), (4, 3, 2, 2)]


def test_license_notices(spark):
    texts = [None, "", " ".join(words(7, 60)), "LICENSED under the Apache License - version 2.0!",
             " ".join(words(8, 33)) + "\nReleased under the MIT License.\n" + " ".join(words(9, 9)),
             "licensed under the terms"]
    found = licenses.license_matches(frame(spark, texts), licenses.notice_templates(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(3, "Apache-2.0"), (4, "MIT")]


def test_exact_notices_are_found_wherever_they_stand(spark):
    notices = [text for _, text in licenses.NOTICES] + ["one two three", "four five six seven"]
    templates = spark.createDataFrame([(i, "x", text) for i, text in enumerate(notices)],
                                      "template_id int, license string, text string")
    filler = words(12, 4_000)
    texts = [" ".join([*filler[i:i + 12 + i % 4], notices[i % len(notices)], *filler[i + 20:i + 35]])
             for i in range(1_500)]
    found = licenses.license_matches(frame(spark, texts), templates).collect()
    assert {(r.doc_id, r.template_id, r.containment, r.place) for r in found} == {
        (i, i % len(notices), 1.0, 12 + i % 4) for i in range(1_500)}


def _runs(text: str) -> list[tuple]:
    found = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    return list(zip(found, found[1:], found[2:]))


def test_changed_notices_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    templates = [(i, name, text) for i, (name, text) in enumerate(licenses.NOTICES)]
    texts = []
    for i in range(160):
        part = templates[i % len(templates)][2].split()
        for k in rng.integers(0, len(part), rng.integers(0, 1 + len(part) // 14)):
            part[k] = rng.choice(["other", "", "two words"])
        texts.append(" ".join([*words(i, 30), *part, *words(i + 500, 30), *part[:len(part) // 2]]))
    expected = set()
    for doc_id, text in enumerate(texts):
        runs, matches = _runs(text), []
        for template_id, _, wanted in templates:
            wanted = _runs(wanted)
            slack = -(-len(wanted) // 10)
            best = max((len({*runs[max(s - slack, 0):s + len(wanted) + slack]} & {*wanted}), -s)
                       for s in range(len(runs)))
            if best[0] >= 0.9 * len({*wanted}):
                matches.append((*best, -template_id))
        if matches:
            expected.add((doc_id, templates[-max((m[0], m[2]) for m in matches)[1]][1]))
    found = licenses.license_matches(frame(spark, texts), licenses.notice_templates(spark)).collect()
    assert {(r.doc_id, r.license) for r in found} == expected and len(found) == len(expected)
    assert 60 < len(expected) < 160
    assert {"BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0"} <= {name for _, name in expected}


@pytest.fixture(scope="module")
def scanner():
    return secret_scan.train_scanner(800)


def test_secret_spans_and_redaction(spark, scanner):
    # Made-up credentials.
    texts = [None, "", "é API_KEY: 'abcdef12'", "token=abc", "x AKIA" + "A1" * 9,
             "ab" * 12, "my pwd: Xk29dkQ8sl2Lq9vB7 ok", "plain words only"]
    spans = scanner.spans(texts)
    assert spans[:6] == [[], [], [("assign", 2, 20)], [], [("access", 2, 24)], [("hex", 0, 24)]]
    assert spans[6] == [("tagged", 8, 25)] and spans[7] == []
    rows = frame(spark, texts).select("doc_id", secret_scan.redacted("text", scanner).alias("t"))
    got = [r.t for r in sorted(rows.collect(), key=lambda r: r.doc_id)]
    assert got[0] is None and got[7] == texts[7] and got[6] == "my pwd: [secret] ok"


def test_many_secrets_in_one_text(scanner):
    # Made-up credentials among characters of several bytes, some within a pattern's span.
    rng = np.random.default_rng(3)
    values = ["".join(rng.choice(list("abcdXYZW0123456789"), 30)) for _ in range(400)]
    parts = [rng.choice(["é my pwd: {}", "日本 token={}", "Bearer {}", "plain words"]).format(v)
             for v in values]
    text = " ".join(parts)
    base = secret_scan.pattern_spans(text)
    found = scanner.spans(["before", text, "é"])[1]
    assert [s for s in found if s[0] != "tagged"] == sorted(base, key=lambda s: s[1])
    tagged = [s for s in found if s[0] == "tagged"]
    assert not [s for s in tagged for _, start, end in base if s[1] < end and start < s[2]]
    announced = [v for v, p in zip(values, parts) if "pwd" in p]
    assert len({text[a:b] for _, a, b in tagged} & set(announced)) > 0.9 * len(announced)


def test_shortened_search_equals_plain_viterbi(scanner):
    tagger, rng = scanner.tagger, np.random.default_rng(4)
    for size in [1, 2, 7, 60] * 5:
        scores = rng.normal(0, 6, (size, 3))
        best = {(tag,): tagger.step[0, tag] + scores[0, tag] for tag in range(3)}
        for row in scores[1:]:  # the best path to each last tag
            paths = [(total + tagger.step[path[-1], tag] + row[tag], (*path, tag))
                     for path, total in best.items() for tag in range(3)]
            best = {path: total for total, path in
                    (max(p for p in paths if p[1][-1] == tag) for tag in range(3))}
        path = max(best, key=lambda p: best[p] + tagger.step[p[-1], 0])
        assert tagger.decode(scores).tolist() == list(path)


def test_tagger_on_held_out_lines(scanner):
    right = wrong = 0
    for line in example_lines(300, seed=77):
        found = scanner.spans([" ".join(w for w, _ in line)])[0]
        if any(tag for _, tag in line) == bool([s for s in found]):
            right += 1
        else:
            wrong += 1
    assert right / (right + wrong) > 0.95


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(tables("sf0.01") + "/documents.parquet")
    model = language_id.fit_language_model(docs.where(~language_id.held_out()), per_language=60)
    found = language_id.identify_languages(
        docs.where(language_id.held_out()).where("lang IS NOT NULL"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    assert np.mean([r.rejected for r in found]) < 0.02
    odd = language_id.identify_languages(frame(spark, [None, "", "12 34", "a"]), model).collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False]


def test_language_sample_is_bounded_when_ids_repeat(spark):
    docs = spark.createDataFrame([(1, f"text {i}", "en") for i in range(50)] + [(2, "texte", "fr")],
                                 "doc_id long, text string, lang string")
    texts, labels = language_id.labelled_sample(docs, 5)
    assert labels == ["en"] * 5 + ["fr"] and len(set(texts)) == 6


def test_empty_tables(spark, scratch_dir, scanner):
    none = frame(spark, ["x"]).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(scratch_dir, "none")
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(none, path, tokenizer, 2)
    assert token_files.read_token_files(spark, path).count() == 0
    assert packing.pack(packing.cut_documents(none, tokenizer, 2, 32), 32).count() == 0
    assert jaccard_join.similar_documents(none).count() == 0
    assert decontamination.benchmark_overlaps(none, items).count() == 0
    notices = licenses.notice_templates(spark)
    assert licenses.license_matches(none, notices).count() == 0
    assert licenses.license_matches(frame(spark, ["some text"]), notices.where("false")).count() == 0
    assert decontamination.benchmark_overlaps(frame(spark, ["some text"]), items).count() == 0
    assert none.select(secret_scan.secret_spans("text", scanner)).count() == 0
    model = language_id.fit_language_model(none)
    row = language_id.identify_languages(frame(spark, ["hello there"]), model).first()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)
