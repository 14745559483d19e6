"""Fingerprints against plain loops over small tables, odd rows included."""

import hashlib

from pyspark.sql import functions as F

from strata.llm import fingerprints
from strata.llm.fingerprints import digests, document_fingerprints, likeness, with_next_document

WORDS = "river stone lamp garden winter copper engine velvet market signal".split()


def _text(seed: int, words: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i + i * seed) % 10] + str((seed + i) % 7)
                    for i in range(words))


def _by_loop(text: str) -> str:
    raw = text.encode()
    counts = [0] * 256
    for a, b, c in zip(raw, raw[1:], raw[2:]):
        counts[((a | b << 8 | c << 16) * 0x9E3779B1 & 0xFFFFFFFF) >> 24] += 1
    limits = [sorted(counts)[i] for i in (63, 127, 191)]
    codes = [sum(c > limit for limit in limits) for c in counts]
    packed = bytes(codes[i] | codes[i + 1] << 2 | codes[i + 2] << 4 | codes[i + 3] << 6
                   for i in range(0, 256, 4))
    return packed.hex()


def test_digests_equal_plain_counts():
    texts = ["", None, "a", "abc", "żółć ☃", "aaaa" * 50, _text(3, 400)]
    found = digests(texts)
    assert [d[2:] for d in found] == [_by_loop(t or "") for t in texts]
    assert found[0] == found[1] and len({len(d) for d in found}) == 1
    assert digests([]) == []


def test_likeness_falls_with_edits():
    text, other = _text(1, 500), _text(8, 500).upper()
    near, far = digests([text[:-80] + other[:80]])[0], digests([other])[0]
    own = digests([text])[0]
    same, edited, unrelated = likeness([own] * 3, [own, near, far])
    assert same == 1 and 0 <= unrelated < edited < 1


def test_document_fingerprints_equal_a_loop(spark, scratch_dir):
    texts = [None, "", "ab", "żółć ☃ end"] + [_text(i, 5 + i * 9 % 70) for i in range(60)]
    rows = [(i * 3, t, "x", "y") for i, t in enumerate(texts)]
    (spark.createDataFrame(rows, "doc_id long, text string, range string, next_text string")
     .repartition(3).write.parquet(f"{scratch_dir}/documents.parquet"))
    found = {r.doc_id: r for r in document_fingerprints(spark, scratch_dir).collect()}
    assert len(found) == len(rows)
    order = sorted(rows, key=lambda r: -r[0])
    for i, (doc_id, text, *_) in enumerate(order):
        text, after = text or "", order[(i + 1) % len(order)][1] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        row = found[doc_id]
        own, new, following = digests([text, edited, after])
        assert (row.n_chars, row.fingerprint, row.edited_fingerprint) == (len(text), own, new)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert [row.near_edited, row.near_next] == likeness([own, own], [new, following]).tolist()


def test_order_holds_with_odd_ids(spark):
    rows = [(5, "a"), (5, "b"), (5, "b"), (None, "z"), (-3, "c"), (9, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = with_next_document(docs, ["text"]).collect()
    assert sorted((r.doc_id or 0, r.text, r.next_text) for r in found) == [
        (-3, "c", "z"), (0, "z", "d"), (5, "a", "b"), (5, "b", "b"), (5, "b", "c"), (9, "d", "a")]
    one = with_next_document(docs.where("doc_id = 9"), ["text"]).collect()
    assert [(r.text, r.next_text) for r in one] == [("d", "d")]
    assert with_next_document(docs.where("false"), ["text"]).count() == 0
    assert docs.where("false").select(fingerprints.fingerprint(F.col("text"))).count() == 0
