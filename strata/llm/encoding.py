"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

from strata.llm.runs import (KnownRuns, as_bytes, chunks, hash_runs, joined, ragged_take,
                             sums_between)

RUNS_KEPT = 1_000_000

#: White space beyond ASCII, as Unicode defines it.
_WIDE_SPACE = re.compile(r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

_LETTER, _MARK, _SPACE, _BREAK = 1, 2, 3, 4
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(65, 91), *range(97, 123)]] = _LETTER
_KINDS[[44, 46]] = _MARK
_KINDS[32] = _SPACE
_KINDS[[9, 10, 11, 12, 13]] = _BREAK


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write each byte as a visible character: this maps the rest."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 256 + i for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts as the library does, but each distinct piece of text once.

    A byte-level tokenizer never joins characters across certain places: before
    white space that follows another character, between a letter and a comma or
    full stop, and after a lone line break or tab. Texts are cut there, each
    distinct piece is encoded by the library, and the ids are put together.
    Texts with white space beyond ASCII, and tokenizers of another kind, are
    encoded whole. Pieces are told apart by 64-bit hashes, and remembered from
    call to call up to ``RUNS_KEPT`` (about 200 MB).
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        spec = json.loads(self.tokenizer.to_str())
        split = spec.get("pre_tokenizer") or {}
        added = spec.get("added_tokens", [])
        self.in_pieces = (
            spec.get("normalizer") is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
            and not any(re.search(r"[\s.,]", t["content"]) or t["content"].isalpha()
                        for t in added))
        self.letters = _byte_letters()
        self._forget()

    def _forget(self) -> None:
        self.known = KnownRuns()
        self.flat = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        """Letters after a space stay one piece in the library too, so its model alone decides."""
        ids: list[list[int] | None] = [None] * len(pieces)
        rest = []
        for i, piece in enumerate(pieces):
            if piece[0] == " " and piece[1:].isalpha() and max(piece) < "\u0250":
                shown = piece.encode().decode("latin-1").translate(self.letters)
                ids[i] = [t.id for t in self.model.tokenize(shown)]
            else:
                rest.append(i)
        for i, found in zip(rest, self._library([pieces[i] for i in rest])):
            ids[i] = found
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        new = np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))
        self.flat = np.concatenate([self.flat, new])
        self.ends = np.concatenate([self.ends, np.cumsum(lengths) + self.ends[-1]])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit arrays, without added special tokens; null is empty."""
        texts = [t or "" for t in texts]
        whole = [i for i, t in enumerate(texts)
                 if not self.in_pieces or not t.isascii() and _WIDE_SPACE.search(t)]
        raw = as_bytes(texts)
        for i in whole:
            raw[i] = b""
        out: list[np.ndarray] = []
        for start, end in chunks(raw):
            out += self._encode_chunk(raw[start:end])
        for i, ids in zip(whole, self._library([texts[i] for i in whole])):
            out[i] = np.array(ids, np.uint32)
        return out

    def _encode_chunk(self, texts: list[bytes]) -> list[np.ndarray]:
        data, bounds = joined(texts)
        if not len(data):
            return [np.empty(0, np.uint32)] * len(texts)
        if len(self.known) > RUNS_KEPT:
            self._forget()
        starts = self._cuts(data, bounds)
        ends = np.append(starts[1:], len(data))
        codes, new = self.known.code(hash_runs(data, starts, ends))
        if len(new):
            view = data.tobytes()
            self._learn([view[a:b].decode() for a, b in zip(starts[new], ends[new])])
        lengths = self.ends[codes + 1] - self.ends[codes]
        flat = ragged_take(self.flat, self.ends[codes], lengths)
        per_text = sums_between(lengths, np.searchsorted(starts, bounds))
        return np.split(flat, np.cumsum(per_text)[:-1])

    @staticmethod
    def _cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        kind = np.zeros(len(data) + 2, np.uint8)
        kind[2:] = _KINDS[data]
        before2, before, kind = kind[:-2], kind[1:-1], kind[2:]
        blank, was_blank = kind >= _SPACE, before >= _SPACE
        cut = blank & ~was_blank
        cut |= (kind == _MARK) & (before == _LETTER)
        cut |= ~blank & (before == _BREAK) & (before2 < _SPACE)
        inside = bounds[:-1][bounds[:-1] < len(data)]
        cut[inside] = True
        return np.flatnonzero(cut)


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a file; a worker keeps it, and the pieces it knows, from task to task.

    A new one for each task would learn the same pieces again, which takes twice the time,
    and leave more memory behind.
    """
    return TextEncoder(path)
