"""A linear-chain conditional random field over words that tags secrets.

Tags are outside, begin and inside. What a word says about its own tag, and its
neighbours' tags, follows from its shape alone, so scores are kept per distinct
word. Weights are fitted by gradient ascent on the log-likelihood of example
lines that a generator writes.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
_TAGS = 3

#: Names that secrets are commonly assigned to or announced by.
_NAMES = re.compile(r"pass(word|wd|phrase)?\b|pwd|secret|token|api.?key|credential|private.?key"
                    r"|access.?key|auth|bearer|client.?key|signature", re.IGNORECASE | re.ASCII)
_KEYED = re.compile(r"[A-Za-z_-]+[\"']?[:=]+[\"']?(?=[^\s\"'])")
_AROUND = "\"'`,;.()[]{}<>"
_SIZES = (8, 4, 5, 3, 5, 5, 2, 2, 2)
_STARTS = np.concatenate([[0], np.cumsum(_SIZES)[:-1]]).tolist()
FEATURES = sum(_SIZES)
#: Bounds of the classes for a value's length, changes of character kind, and distinct characters.
_LENGTHS = (1, 4, 8, 12, 16, 24, 40)
_CHANGES = (0.01, 0.15, 0.3, 0.5)
_VARIETY = (2, 6, 10, 14)
#: Shares of words with digits in a whole text, from which file features are made.
_DENSITIES = (0.02, 0.1, 0.3)


def value_bounds(word: str) -> tuple[int, int]:
    """Where a word's value stands in it, without a name before ``=`` or ``:``, quotes and stops."""
    match = _KEYED.match(word)
    start = match.end() if match else 0
    end = start + len(word[start:].rstrip(_AROUND))
    return start + len(word[start:end]) - len(word[start:end].lstrip(_AROUND)), end


def word_features(word: str) -> list[int]:
    """The features of one word: one of each family (length, digits, case, ...)."""
    match = _KEYED.match(word)
    value = (word[match.end():] if match else word).strip(_AROUND)
    size = len(value)
    if value.isalpha() and (size == 1 or value[1:].islower()):  # most words of prose
        raised = value[0].isupper()
        return _located(size, 0, 3 if raised else 1, 0, 1 / size if raised and size > 1 else 0,
                        len(set(value)), word, match)
    digits = sum(map(str.isdigit, value))
    upper = sum(map(str.isupper, value))
    letters = sum(map(str.isalpha, value))
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "o"
             for c in value]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / max(len(kinds), 1)
    marks = size - digits - letters
    return _located(
        size, 0 if not digits else 1 if digits == size else 2 if digits * 4 < size else 3,
        0 if not letters else 1 if not upper else 2 if upper == letters
        else 3 if upper == 1 and value[0].isupper() else 4,
        0 if not marks else 1 if marks * 8 < size else 2, changes, len(set(value)), word, match)


def _located(size: int, digits: int, case: int, marks: int, changes: float, distinct: int,
             word: str, match: re.Match | None) -> list[int]:
    """Positions of a word's features in the weights, family by family."""
    family = (bisect_right(_LENGTHS, size), digits, case, marks,
              bisect_right(_CHANGES, changes), bisect_right(_VARIETY, distinct),
              int(bool(_NAMES.search(word))), int(bool(match)),
              int(word.strip("\"'") in ("=", ":", ":=", "=>")))
    return [start + f for start, f in zip(_STARTS, family)]


@dataclass
class SecretTagger:
    """Weights for a word's own tag, for the tags after and before it, per file, and per step."""

    own: np.ndarray
    after: np.ndarray
    before: np.ndarray
    file: np.ndarray
    step: np.ndarray

    def parts(self, words: list[str], kind: type = float) -> np.ndarray:
        """For each word: scores of its own tag, of the next word's and of the previous one's."""
        found = np.array([word_features(w) for w in words], np.int64).reshape(-1, len(_SIZES))
        return np.stack([w[found].sum(1) for w in (self.own, self.after, self.before)], 1).astype(kind)

    def undecided(self, scores: np.ndarray) -> np.ndarray:
        """Words that may be more than outside: their other tags don't trail by all steps can add."""
        slack = 2 * (self.step.max() - self.step.min())
        return scores[:, 1:].max(1) - scores[:, 0] > -slack

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequence (Viterbi) for the scores of consecutive words.

        A word whose other tags trail by more than any steps can make up for is
        outside in every best sequence, so only the runs between such words are
        searched. That changes no result.
        """
        tags = np.zeros(len(scores), np.int8)
        open_ = np.concatenate([[False], self.undecided(scores), [False]])
        edges = np.flatnonzero(np.diff(open_.astype(np.int8)))
        for start, end in zip(edges[::2], edges[1::2]):
            best = scores[start] + self.step[OUTSIDE]
            back = []
            for i in range(start + 1, end):
                reach = best[:, None] + self.step
                back.append(reach.argmax(0))
                best = reach.max(0) + scores[i]
            tag = int((best + self.step[:, OUTSIDE]).argmax())
            for i in range(end - 1, start - 1, -1):
                tags[i] = tag
                tag = int(back[i - start - 1][tag]) if i > start else tag
        return tags


def file_feature(with_digits: float) -> int:
    """Kind of a text by the share of its words that hold digits."""
    return int(np.searchsorted(_DENSITIES, with_digits, "right"))


def example_lines(count: int, seed: int) -> list[list[tuple[str, int]]]:
    """Invented lines of (word, tag): prose, numbers, paths and code, half with a made-up secret."""
    rng = random.Random(seed)
    lower, alnum = string.ascii_lowercase, string.ascii_letters + string.digits

    def some(letters: str, low: int, high: int) -> str:
        return "".join(rng.choice(letters) for _ in range(rng.randint(low, high)))

    def plain() -> str:
        digit = string.digits
        return rng.choice([
            *[lambda: some(lower, 1, 9)] * 14, *[lambda: some(lower, 2, 12).capitalize()] * 3,
            lambda: some(lower, 9, 26), lambda: some(lower, 2, 8) + rng.choice(",.;:!?"),
            lambda: some(digit, 1, 12), lambda: f"{some(digit, 1, 4)}.{some(digit, 1, 3)}",
            lambda: f"20{some(digit, 2, 2)}-{some(digit, 2, 2)}-{some(digit, 2, 2)}",
            lambda: f"https://{some(lower, 4, 9)}.example/{some(lower, 3, 9)}/{some(digit, 1, 6)}",
            lambda: f"{some(lower, 3, 8)}.{some(digit, 1, 3)}@{some(lower, 4, 8)}.example",
            lambda: f"/{some(lower, 3, 7)}/{some(lower, 3, 9)}_{some(digit, 1, 3)}.txt",
            lambda: f"{some(lower, 3, 7)}={some(lower, 2, 8)}", lambda: f"+{some(digit, 8, 12)}",
            lambda: f"{some(lower, 3, 6)}{some(lower, 3, 7).capitalize()}()",
            lambda: rng.choice(["token", "secret", "password", "key", "auth"]),
            lambda: some(string.ascii_uppercase, 2, 7), lambda: "=", lambda: "-",
        ])()

    def secret() -> list[tuple[str, int]]:
        value = rng.choice([
            lambda: some("0123456789abcdef", 18, 64), lambda: some(alnum, 16, 48),
            lambda: some(alnum + "-_", 20, 60), lambda: some(alnum + "+/", 24, 64) + "==",
            lambda: f"{some(lower, 2, 4)}_{some(alnum, 20, 40)}"])()
        name = rng.choice(["password", "passwd", "pwd", "secret", "token", "api_key", "auth",
                           "client_secret", "access-key", "credential", "signature"])
        quote = rng.choice(["", "", '"', "'"])
        return rng.choice([
            lambda: [(f"{name}{rng.choice('=:')}{quote}{value}{quote}", BEGIN)],
            lambda: [(name, OUTSIDE), (rng.choice("=:"), OUTSIDE), (f"{quote}{value}{quote}", BEGIN)],
            lambda: [(f"{name}:", OUTSIDE), (f"{quote}{value}{quote}", BEGIN)],
            lambda: [("Bearer", OUTSIDE), (value, BEGIN)],
            lambda: [(f"{name}:", OUTSIDE), (value, BEGIN), (some(alnum, 16, 40), INSIDE)]])()

    lines = []
    for _ in range(count):
        line = [(plain(), OUTSIDE) for _ in range(rng.randint(3, 14))]
        if rng.random() < 0.5:
            at = rng.randint(0, len(line))
            line[at:at] = secret()
        lines.append(line)
    return lines


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis))


def fit_tagger(lines: list[list[tuple[str, int]]], rounds: int = 80, rate: float = 0.2,
               decay: float = 1e-4) -> SecretTagger:
    """Weights of the highest likelihood, by Adam steps over all lines at once."""
    longest = max(map(len, lines))
    features = np.full((len(lines), longest + 2, len(_SIZES)), FEATURES)
    gold = np.zeros((len(lines), longest), np.int64)
    for i, line in enumerate(lines):
        for k, (word, tag) in enumerate(line):
            features[i, k + 1], gold[i, k] = word_features(word), tag
    present = features[:, 1:-1, 0] < FEATURES
    digits = np.isin(features[:, 1:-1, 1], _STARTS[1] + np.arange(1, 4)) & present
    files = np.array([file_feature(x) for x in digits.sum(1) / present.sum(1)])
    weights = np.zeros(3 * (FEATURES + 1) * _TAGS + (len(_DENSITIES) + 1) * _TAGS + _TAGS * _TAGS)
    shapes = [(FEATURES + 1, _TAGS)] * 3 + [(len(_DENSITIES) + 1, _TAGS), (_TAGS, _TAGS)]
    cuts = np.cumsum([a * b for a, b in shapes])[:-1]
    views = [features[:, 1:-1], features[:, :-2], features[:, 2:]]
    first = second = np.zeros_like(weights)
    for turn in range(1, rounds + 1):
        own, after, before, file, step = (
            w.reshape(s) for w, s in zip(np.split(weights, cuts), shapes))
        scores = sum(w[v].sum(2) for w, v in zip((own, after, before), views))
        scores = scores + file[files][:, None]
        scores[~present] = [0, -50, -50]
        forward, backward = [scores[:, 0] + step[OUTSIDE]], [np.zeros_like(scores[:, 0])
                                                              + step[:, OUTSIDE]]
        for k in range(1, longest):
            forward.append(_log_sum(forward[-1][:, :, None] + step, 1) + scores[:, k])
            backward.append(_log_sum(step + (scores[:, -k] + backward[-1])[:, None], 2))
        alpha, beta = np.stack(forward, 1), np.stack(backward[::-1], 1)
        total = _log_sum(alpha[:, -1] + beta[:, -1], 1)[:, None, None]
        error = np.eye(_TAGS)[gold] - np.exp(alpha + beta - total)
        error[~present] = 0
        pairs = np.exp(alpha[:, :-1, :, None] + step + (scores + beta)[:, 1:, None]
                       - total[..., None])
        inner = present[:, 1:]
        seen = np.zeros((_TAGS, _TAGS))
        np.add.at(seen, (gold[:, :-1][inner], gold[:, 1:][inner]), 1)
        slopes = []
        for view in views:
            slope = np.stack([np.bincount(view.ravel(), np.repeat(error[:, :, tag], len(_SIZES)),
                                          FEATURES + 1) for tag in range(_TAGS)], 1)
            slope[FEATURES] = 0
            slopes.append(slope)
        slope = np.zeros((len(_DENSITIES) + 1, _TAGS))
        np.add.at(slope, files, error.sum(1))
        slopes += [slope, seen - pairs[inner].sum(0)]
        slope = np.concatenate([s.ravel() for s in slopes]) / len(lines) - decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights = weights + rate * (first / (1 - 0.9 ** turn)) / (
            np.sqrt(second / (1 - 0.99 ** turn)) + 1e-8)
    own, after, before, file, step = (
        w.reshape(s) for w, s in zip(np.split(weights, cuts), shapes))
    return SecretTagger(own, after, before, file, step)
