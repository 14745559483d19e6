"""Language identification: averaged subword embeddings with a linear softmax.

A text is the mean of the embeddings of its hashed byte n-grams. Embeddings and
softmax are trained together by stochastic gradient descent on a bounded sample
of labelled rows. Part of the sample is held back to calibrate the scores and to
set the score below which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.batches import use_small_batches
from strata.llm.runs import KnownRuns, as_bytes, chunks, hash_runs, joined, mix, sums_between
from strata.session import table

UNKNOWN = "und"
BUCKETS = 1 << 16
SIZES = (2, 3, 4)
SEGMENT = 160
RUNS_KEPT = 500_000
#: Texts scored at once: about 200 bytes of memory are needed per character.
CHUNK_CHARACTERS = 500_000

_FOUND = T.StructType([T.StructField("lang_pred", T.StringType()),
                       T.StructField("score", T.DoubleType()),
                       T.StructField("rejected", T.BooleanType())])
_FACTORS = mix(np.arange(11, 11 + max(SIZES), dtype=np.uint64)) | np.uint64(1)


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes of all texts, and the starts and text bounds of their words.

    Every text gets a space at both ends; a word begins with the space before it.
    """
    data, bounds = joined(as_bytes([f" {(t or '').lower()} " for t in texts]))
    blank = (data == 32) | (data == 10)
    cut = blank & ~np.concatenate([[False], blank[:-1]])
    cut[bounds[:-1]] = True
    return data, np.flatnonzero(cut), bounds


def _subwords(data: np.ndarray, starts: np.ndarray, ends: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each word with the byte after it, and how many each word has."""
    owner = np.full(len(data), -1)
    lengths = ends - starts
    owner[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())] = (
        np.repeat(np.arange(len(starts)), lengths))
    limit = np.minimum(ends + 1, len(data))
    found, words = [], []
    for n in SIZES:
        at = np.flatnonzero(owner[: len(data) - n + 1] >= 0) if len(data) >= n else owner[:0]
        at = at[at + n <= limit[owner[at]]]
        value = np.full(len(at), n, np.uint64)
        for k in range(n):
            value += data[at + k].astype(np.uint64) * _FACTORS[k]
        found.append((mix(value) % np.uint64(BUCKETS)).astype(np.int64))
        words.append(owner[at])
    buckets, words = np.concatenate(found), np.concatenate(words)
    order = np.argsort(words, kind="stable")
    return buckets[order], np.bincount(words, minlength=len(starts))


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all texts, and where those of each text start; made in chunks to save memory."""
    found, sizes = [], [np.zeros(1, np.int64)]
    for start, end in chunks(texts, CHUNK_CHARACTERS):
        data, starts, bounds = _words(texts[start:end])
        buckets, counts = _subwords(data, starts, np.append(starts[1:], len(data)))
        found.append(buckets.astype(np.uint16))
        sizes.append(sums_between(counts, np.searchsorted(starts, bounds)))
    return np.concatenate(found), np.cumsum(np.concatenate(sizes))


@dataclass
class LanguageModel:
    """Logits per n-gram bucket (embedding times softmax weights), temperature and threshold."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0
    _known: KnownRuns = field(default_factory=KnownRuns, repr=False)
    _sums: np.ndarray | None = field(default=None, repr=False)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Calibrated probability of each language for each text, from all of its n-grams."""
        out = [np.empty((0, len(self.languages)))]
        for start, end in chunks([t or "" for t in texts], CHUNK_CHARACTERS):
            out.append(self._chunk(texts[start:end]))
        return np.concatenate(out)

    def _chunk(self, texts: list[str | None]) -> np.ndarray:
        data, starts, bounds = _words(texts)
        ends = np.append(starts[1:], len(data))
        if self._sums is None or len(self._known) > RUNS_KEPT:
            self._known, self._sums = KnownRuns(), np.empty((0, len(self.languages) + 1))
        codes, new = self._known.code(hash_runs(data, starts, ends))
        if len(new):
            buckets, counts = _subwords(data, starts[new], ends[new])
            edges = np.concatenate([[0], np.cumsum(counts)])
            sums = [sums_between(self.logits[buckets, k], edges)
                    for k in range(len(self.languages))]
            self._sums = np.concatenate([self._sums, np.stack([*sums, counts], 1)])
        edges = np.searchsorted(starts, bounds)
        total = np.stack([sums_between(self._sums[codes, k], edges)
                          for k in range(len(self.languages) + 1)], 1)
        mean = total[:, :-1] / np.maximum(total[:, -1:], 1) + self.bias
        return _softmax(mean / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


def _segments(text: str) -> list[str]:
    """A text in parts of ``SEGMENT`` characters, so that the model learns from short texts too."""
    return [text[i:i + SEGMENT] for i in range(0, max(len(text), 1), SEGMENT)]


def train(texts: list[str], labels: list[str], dimensions: int = 12, epochs: int = 4,
          rate: float = 20.0, rejected: float = 0.001, seed: int = 7) -> LanguageModel:
    """Fit a model; every fifth text calibrates it.

    The temperature minimizes the calibration texts' log loss. The threshold is
    the score that a share ``rejected`` of their right predictions falls below,
    at most one half. Without labels the model knows no language.
    """
    languages = sorted(set(labels))
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((BUCKETS, len(languages))),
                             np.zeros(len(languages)))
    rng = np.random.default_rng(seed)
    kept = [i for i in range(len(texts)) if i % 5] or list(range(len(texts)))
    parts = [(s, languages.index(labels[i])) for i in kept for s in _segments(texts[i])]
    buckets, edges = _features([s for s, _ in parts])
    target = np.array([y for _, y in parts])
    embedding = rng.normal(0, 0.1, (BUCKETS, dimensions))
    weights = rng.normal(0, 0.1, (dimensions, len(languages)))
    share = len(target) / np.maximum(np.bincount(target, minlength=len(languages)), 1)
    share = share / len(languages)
    bias = np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(target))
        for batch in np.array_split(order, -(-len(order) // 64)):
            own = [buckets[edges[i]:edges[i + 1]] for i in batch]
            sizes = np.array([len(b) for b in own])
            flat, row = np.concatenate(own), np.repeat(np.arange(len(batch)), sizes)
            mean = np.stack([np.bincount(row, embedding[flat, d], len(batch))
                             for d in range(dimensions)], 1) / np.maximum(sizes, 1)[:, None]
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(batch)), target[batch]] -= 1
            error *= share[target[batch]][:, None] / len(batch)
            pull = (error @ weights.T) / np.maximum(sizes, 1)[:, None]
            weights -= step * mean.T @ error
            bias -= 0.05 * step * error.sum(0)
            np.add.at(embedding, flat, -step * pull[row])
    model = LanguageModel(languages, embedding @ weights, bias)
    held = [(s, languages.index(labels[i])) for i in range(0, len(texts), 5)
            for s in (texts[i], _segments(texts[i])[0])]
    truth = np.array([y for _, y in held])
    logits = np.log(np.maximum(model.scores([s for s, _ in held]), 1e-300))
    choices = np.geomspace(0.05, 5, 40)
    losses = [-np.log(np.maximum(_softmax(logits / t)[np.arange(len(truth)), truth], 1e-12)).mean()
              for t in choices]
    model.temperature = float(choices[int(np.argmin(losses))])
    scores = _softmax(logits / model.temperature)
    right = scores.argmax(1) == truth
    model.threshold = float(min(0.5, np.quantile(scores.max(1)[right], rejected))
                            if right.any() else 0.5)
    model._sums = None  # what calibration remembered is not sent to the tasks
    model._known = KnownRuns()
    return model


def labelled_sample(docs: DataFrame, per_language: int) -> tuple[list[str], list[str]]:
    """Texts and languages of up to ``per_language`` rows of each language, chosen by hash.

    Only ids and labels are ranked; the texts of the chosen rows are fetched after. As a
    doc_id may be repeated in many rows, those are limited once more.
    """
    rows = docs.where("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (rows.select("doc_id", "lang").withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= per_language).select("doc_id").distinct())
    found = (rows.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "lang")
             .withColumn("n", F.row_number().over(order.orderBy(
                 F.xxhash64("doc_id"), "doc_id", "text")))
             .where(F.col("n") <= per_language).collect())
    found.sort(key=lambda r: (r.doc_id, r.lang, r.text))
    return [r.text for r in found], [r.lang for r in found]


def fit_language_model(docs: DataFrame, per_language: int = 400) -> LanguageModel:
    """Train on a sample of ``docs`` (doc_id, text, lang) of at most ``per_language`` each."""
    return train(*labelled_sample(docs, per_language))


def language(text: Column, model: LanguageModel) -> Column:
    """lang_pred, score and rejected of a text column, from whole texts, as a struct.

    Null texts and texts without a letter are ``und`` with score 0, and rejected;
    so is everything if the model knows no language.
    """

    @F.pandas_udf(_FOUND)
    def predict(texts: pd.Series) -> pd.DataFrame:
        values = texts.tolist()
        lettered = np.array([bool(model.languages) and t is not None and any(map(str.isalpha, t))
                             for t in values], bool)
        names, scores = np.full(len(values), UNKNOWN, object), np.zeros(len(values))
        if lettered.any():
            found = model.scores(values)
            names[lettered] = np.array(model.languages, object)[found.argmax(1)][lettered]
            scores[lettered] = found.max(1)[lettered]
        return pd.DataFrame({"lang_pred": names, "score": scores,
                             "rejected": ~lettered | (scores < model.threshold)})

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred, score and rejected (see :func:`language`) to every row.

    Columns of these names that ``docs`` already has are replaced.
    """
    use_small_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c not in _FOUND.names]
    return docs.select(*kept, language(F.col(text), model).alias("_found")).select(*kept, "_found.*")


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document of ``documents``; a fifth is never learned from."""
    docs = table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text", held_out().alias("held_out")), model
                              ).select("doc_id", "held_out", "lang_pred", "score", "rejected")
