"""Token counts of a sentencepiece BPE model, merged in numpy for many words at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import use_small_batches
from strata.llm.encoding import tokenizer_path
from strata.llm.runs import KnownRuns, as_bytes, chunks, hash_runs, joined, sums_between
from strata.session import table

RUNS_KEPT = 2_000_000

_SPACE = "▁"
_NONE = np.iinfo(np.int32).max


class PairMerger:
    """The merges of a model as arrays: for two neighbouring symbols, a rank and the result.

    Symbols are numbers: one for each piece that can take part in a merge and
    for each character of such pieces. Any other character has a number of its
    own that never merges, and counts as its UTF-8 bytes.
    """

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = proto.ModelProto.SentencePiece
        spec = model.normalizer_spec
        if (model.trainer_spec.model_type != proto.TrainerSpec.BPE or spec.precompiled_charsmap
                or spec.remove_extra_whitespaces or not spec.escape_whitespaces
                or not model.trainer_spec.byte_fallback
                or model.trainer_spec.treat_whitespace_as_suffix
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)):
            raise ValueError(f"{path}: only BPE models with byte fallback, without text "
                             "normalization and without pieces of the user are supported")
        self.prefix = " " if spec.add_dummy_prefix else ""
        pieces = {p.piece: p.score for p in model.pieces if p.type == kinds.NORMAL}
        self.by_word = not any(_SPACE in p.lstrip(_SPACE) for p in pieces)
        names = list(pieces)
        names += sorted({c for p in pieces for c in p} - pieces.keys())
        number = {name: i for i, name in enumerate(names)}
        self.unknown = len(names)
        self.symbols = np.full(0x110000, self.unknown, np.int32)
        self.costs = np.array([1 if n in pieces else len(n.encode()) for n in names] + [0])
        for name in names:
            if len(name) == 1:
                self.symbols[ord(name)] = number[name]
        self.symbols[ord(" ")] = self.symbols[ord(_SPACE)]
        ranks = {s: i for i, s in enumerate(sorted(set(pieces.values()), reverse=True))}
        pairs = sorted(
            (number[p[:cut]] * (self.unknown + 1) + number[p[cut:]], ranks[score], number[p])
            for p, score in pieces.items() for cut in range(1, len(p))
            if p[:cut] in number and p[cut:] in number)
        self.keys, self.ranks, self.results = (
            np.array(x, t) for x, t in zip(zip(*pairs), (np.int64, np.int32, np.int32)))
        # Where no pair with the new symbol comes before the merge itself, nor shares its
        # rank, equal pairs of a word can be merged together.
        earliest = np.full(self.unknown + 1, _NONE, np.int32)
        np.minimum.at(earliest, self.keys // (self.unknown + 1), self.ranks)
        np.minimum.at(earliest, self.keys % (self.unknown + 1), self.ranks)
        shared = np.bincount([ranks[s] for s in pieces.values()])[self.ranks] > 1
        self.together = (earliest[self.results] > self.ranks) & ~shared

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in the table of merges, -1 if the two never merge."""
        wanted = left.astype(np.int64) * (self.unknown + 1) + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, at, -1)

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word (not empty), all words in step.

        In every step each word merges its pair of lowest rank, the leftmost of
        equals. Words that have no pair left are counted and leave the arrays.
        """
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64))
        symbol = self.symbols[points]
        size = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        totals = np.bincount(word, np.where(symbol == self.unknown, size, 0),
                             len(words)).astype(np.int64)
        pair = np.full(len(symbol), -1)
        inner = np.flatnonzero(word[:-1] == word[1:])
        pair[inner] = self._find(symbol[inner], symbol[inner + 1])
        while len(symbol):
            rank = np.where(pair < 0, _NONE, self.ranks[pair])
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(rank, starts)
            lowest = np.repeat(lowest, np.diff(starts, append=len(word)))
            done = lowest == _NONE
            if done.any():
                np.add.at(totals, word[done], self.costs[symbol[done]])
                word, symbol, pair = word[~done], symbol[~done], pair[~done]
                rank, lowest = rank[~done], lowest[~done]
                if not len(word):
                    break
            at = np.flatnonzero(rank == lowest)
            first = np.diff(word[at], prepend=-1) != 0
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)  # overlapping equal pairs: every other
            place = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
            at = at[first | self.together[pair[at]] & (place % 2 == 0)]
            symbol[at] = self.results[pair[at]]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))
            word, symbol, pair = word[keep], symbol[keep], pair[keep]
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            pair[changed] = -1
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            pair[changed] = self._find(symbol[changed], symbol[changed + 1])
        return totals


class TokenCounter:
    """Counts the tokens of whole texts; each distinct word is merged once and remembered."""

    def __init__(self, path: str):
        self.merger = PairMerger(path)
        self._forget()

    def _forget(self) -> None:
        self.known = KnownRuns()
        self.counts = np.empty(0, np.int64)

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text without added ones; null and empty texts have none."""
        prefix = self.merger.prefix
        raw = as_bytes([prefix + t.replace(_SPACE, " ") if t else "" for t in texts])
        out = [self._count_chunk(raw[start:end]) for start, end in chunks(raw)]
        return np.concatenate([np.empty(0, np.int64), *out])

    def _count_chunk(self, texts: list[bytes]) -> np.ndarray:
        data, bounds = joined(texts)
        if not len(data):
            return np.zeros(len(texts), np.int64)
        if len(self.known) > RUNS_KEPT:
            self._forget()
        blank = data == 32
        cut = np.zeros(len(data), bool)
        if self.merger.by_word:
            cut[1:] = blank[1:] & ~blank[:-1]
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        codes, new = self.known.code(hash_runs(data, starts, ends))
        if len(new):
            view = data.tobytes()
            words = [view[a:b].decode() for a, b in zip(starts[new], ends[new])]
            self.counts = np.concatenate([self.counts, self.merger.count(words)])
        return sums_between(self.counts[codes], np.searchsorted(starts, bounds))


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The counter of a model file; a worker keeps it, and its words, from task to task."""
    return TokenCounter(path)


def count_tokens(text: Column, model_file: str) -> Column:
    """Number of tokens of a text column under a sentencepiece BPE model; 0 for null."""

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        return pd.Series(token_counter(model_file).count(texts.tolist()))

    return counts(text)


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether its tokens exceed ``limit``."""
    use_small_batches(spark)
    docs = table(spark, tables_dir, "documents")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
        .alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
