"""Secrets in texts: fixed patterns, and what a conditional random field tags besides."""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.batches import use_small_batches
from strata.llm.crf import (BEGIN, OUTSIDE, SecretTagger, example_lines, file_feature, fit_tagger,
                            value_bounds)
from strata.llm.runs import KnownRuns, as_bytes, chunks, hash_runs, joined, sums_between
from strata.session import table

RUNS_KEPT = 500_000

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "tagged")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = ("password", "passwd", "secret", "token", "api")

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Assigned secrets (6 characters or more), access keys (20) and hexadecimal runs (24)."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def _apart(spans: list[tuple[int, int]], base: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Those of ``spans`` that overlap none of ``base``."""
    ordered = sorted((start, end) for _, start, end in base)
    starts = [start for start, _ in ordered]
    reach = [0, *accumulate((end for _, end in ordered), max)]
    return [(a, b) for a, b in spans if reach[bisect_left(starts, b)] <= a]


@dataclass
class SecretScanner:
    """Finds the secrets of many texts; keeps the tagger's scores of words it has seen."""

    tagger: SecretTagger
    _known: KnownRuns = field(default_factory=KnownRuns, repr=False)
    _parts: np.ndarray | None = field(default=None, repr=False)
    _digits: np.ndarray | None = field(default=None, repr=False)

    def spans(self, texts: list[str | None]) -> list[list[tuple[str, int, int]]]:
        """(kind, start, end) of every secret of each text, in code points, sorted by start.

        Tagged words that overlap a pattern's span add nothing to it and are left out.
        """
        raw = as_bytes(texts)
        out = []
        for start, end in chunks(raw):
            tagged = self._tagged(raw[start:end])
            for i in range(start, end):
                text = texts[i] or ""
                base = pattern_spans(text)
                extra = [("tagged", a, b) for a, b in _apart(tagged.get(i - start, []), base)]
                out.append(sorted(base + extra, key=lambda s: (s[1], KINDS.index(s[0]))))
        return out

    def _tagged(self, texts: list[bytes]) -> dict[int, list[tuple[int, int]]]:
        """Spans that the tagger finds, for the texts that have any."""
        data, bounds = joined(texts)
        blank = np.concatenate([[True], _BLANK[data], [True]])
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        starts = np.flatnonzero(~blank[1:-1] & (blank[:-2] | edge[:-1]))
        ends = np.flatnonzero(~blank[1:-1] & (blank[2:] | edge[1:])) + 1
        if not len(starts):
            return {}
        if self._parts is None or len(self._known) > RUNS_KEPT:
            self._known, self._parts = KnownRuns(), np.empty((0, 3, 3), np.float32)
            self._digits = np.empty(0, bool)
        codes, new = self._known.code(hash_runs(data, starts, ends))
        if len(new):
            view = data.tobytes()
            words = [view[a:b].decode() for a, b in zip(starts[new], ends[new])]
            self._parts = np.concatenate([self._parts, self.tagger.parts(words, np.float32)])
            digit = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
            self._digits = np.concatenate([self._digits, digit[ends[new]] > digit[starts[new]]])
        first = np.searchsorted(starts, bounds)
        inner = np.ones(len(starts), bool)
        inner[first[:-1][first[:-1] < len(starts)]] = False
        inner = np.flatnonzero(inner)
        scores = self._parts[codes, 0].astype(float)
        scores[inner] += self._parts[codes[inner - 1], 1]
        scores[inner - 1] += self._parts[codes[inner], 2]
        counts = np.diff(first)
        density = sums_between(self._digits[codes].astype(np.int64), first) / np.maximum(counts, 1)
        scores += np.repeat(self.tagger.file[[file_feature(d) for d in density]], counts, axis=0)
        open_ = sums_between(self.tagger.undecided(scores).astype(np.int64), first)
        found = {}
        for i in np.flatnonzero(open_):
            a, b = first[i], first[i + 1]
            tags = self.tagger.decode(scores[a:b])
            spans: list[list[int]] = []
            held = np.flatnonzero(tags != OUTSIDE)
            begins = starts[a + held] - bounds[i]
            # code points before a word: its bytes without those that continue a character
            continued = np.flatnonzero((data[bounds[i]:bounds[i + 1]] & 0xC0) == 0x80)
            for k, at in zip(held, (begins - np.searchsorted(continued, begins)).tolist()):
                word = data[starts[a + k]:ends[a + k]].tobytes().decode()
                low, high = value_bounds(word)
                if tags[k] == BEGIN or not spans or not k or tags[k - 1] == OUTSIDE:
                    spans.append([at + low, at + high])
                else:
                    spans[-1][1] = at + high
            found[int(i)] = [(low, high) for low, high in spans if high > low]
        return found


def train_scanner(lines: int = 1500, seed: int = 5) -> SecretScanner:
    """A scanner whose tagger has learned from that many generated example lines."""
    return SecretScanner(fit_tagger(example_lines(lines, seed)))


def secret_spans(text: Column, scanner: SecretScanner) -> Column:
    """Array of (kind, start, end) for every secret of a text column; empty for null."""
    kind = T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType())]))

    @F.pandas_udf(kind)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in found]
                          for found in scanner.spans(texts.tolist())], dtype=object)

    return spans(text)


def redacted(text: Column, scanner: SecretScanner, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of every secret; texts without one are unchanged."""

    @F.pandas_udf(T.StringType())
    def redact(texts: pd.Series) -> pd.Series:
        values = texts.tolist()
        out = []
        for value, found in zip(values, scanner.spans(values)):
            done, parts = 0, []
            for _, start, end in found:
                if end > done:
                    parts += [value[done:start], mark] if start >= done else []
                    done = end
            out.append("".join(parts) + value[done:] if found else value)
        return pd.Series(out, dtype=object)

    return redact(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document of ``documents``: counts, a digest of the patterns' spans, all spans."""
    use_small_batches(spark)
    docs = table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secret_spans(F.col("text"), train_scanner()).alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "tagged")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
