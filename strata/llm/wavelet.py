"""Wavelet matrix: a sequence of token ids as bit planes that answer queries in place."""

from __future__ import annotations

import struct

import numpy as np
import zstandard

#: Bytes of a plane that are compressed together.
_FRAME = 16_384
_HEAD = struct.Struct("<4sIQ")
_MAGIC = b"WVM2"


class WaveletMatrix:
    """Token ids stored as one bit plane per binary digit, highest digit first.

    Each plane is ordered by the digits above it (zeros before ones, stably) and cut into
    frames that are compressed one by one. A directory says where each frame lies and how
    many ones the plane has before it. Reading a token, counting one or looking up where it
    occurs therefore unpacks a frame or two of each plane, not the sequence.
    """

    def __init__(self, content: bytes):
        marker, width, self.size = _HEAD.unpack_from(content)
        if marker != _MAGIC:
            raise ValueError("not a wavelet matrix file")
        frames = -(-self.size // (_FRAME * 8))
        cells = width * (frames + 1)
        directory = np.frombuffer(content, "<u8", 2 * cells, _HEAD.size).reshape(2, width, frames + 1)
        self._content = content
        self._places = directory[0].astype(np.int64) + _HEAD.size + 16 * cells
        self.ones = directory[1].astype(np.int64)
        self.zeros = [self.size - int(ones[-1]) for ones in self.ones]
        self._unpacked: dict[int, tuple[int, np.ndarray]] = {}

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """From ids below 2**32; as many planes as the largest id has binary digits."""
        ids = np.asarray(ids, np.uint32)
        width = int(ids.max()).bit_length() if len(ids) else 0
        values = ids.astype(np.uint16) if width <= 16 else ids
        packer = zstandard.ZstdCompressor(1)
        places, ones, frames, at = [], [], [], 0
        for digit in reversed(range(width)):
            bits = (values >> digit) & 1 == 1
            plane = np.packbits(bits, bitorder="little")
            count = 0
            for start in range(0, len(plane), _FRAME):
                frame = plane[start:start + _FRAME]
                places.append(at)
                ones.append(count)
                frames.append(packer.compress(frame.tobytes()))
                at += len(frames[-1])
                count += int(np.bitwise_count(frame).sum(dtype=np.int64))
            places.append(at)
            ones.append(count)
            values = np.concatenate([values[~bits], values[bits]])
        return cls(b"".join([_HEAD.pack(_MAGIC, width, len(ids)),
                             np.array([places, ones], "<u8").tobytes(), *frames]))

    def to_bytes(self) -> bytes:
        """The file content: head, directory and compressed frames."""
        return self._content

    @classmethod
    def from_bytes(cls, content: bytes) -> WaveletMatrix:
        """Only the directory is read; frames are unpacked when they are asked for."""
        return cls(content)

    def __len__(self) -> int:
        return self.size

    def _frame(self, level: int, number: int) -> np.ndarray:
        """The bytes of a frame; the last one used of each plane is kept."""
        held = self._unpacked.get(level)
        if held is None or held[0] != number:
            start, end = self._places[level, number:number + 2]
            held = number, np.frombuffer(zstandard.decompress(self._content[start:end]), np.uint8)
            self._unpacked[level] = held
        return held[1]

    def _rank(self, level: int, position: int) -> int:
        """Ones of a plane before a position."""
        number, bit = divmod(position, _FRAME * 8)
        count = int(self.ones[level, number])
        if bit:
            frame = self._frame(level, number)
            whole, rest = divmod(bit, 8)
            count += int(np.bitwise_count(frame[:whole]).sum(dtype=np.int64))
            if rest:
                count += (int(frame[whole]) & ((1 << rest) - 1)).bit_count()
        return count

    def __getitem__(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        value = 0
        for level in range(len(self.ones)):
            number, at = divmod(position, _FRAME * 8)
            bit = int(self._frame(level, number)[at // 8]) >> (at % 8) & 1
            ones = self._rank(level, position)
            position = self.zeros[level] + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _narrow(self, token: int, start: int, end: int) -> tuple[int, int]:
        """The run in the order below the last plane that holds a token of ``[start, end)``."""
        if token < 0 or token >> len(self.ones):
            return 0, 0
        for level in range(len(self.ones)):
            ones = self._rank(level, start), self._rank(level, end)
            if token >> (len(self.ones) - 1 - level) & 1:
                start, end = self.zeros[level] + ones[0], self.zeros[level] + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs at positions from ``start`` up to ``end``."""
        start, end = self._narrow(token, start, self.size if end is None else end)
        return end - start

    def _occurrences(self, token: int, first: int, last: int) -> np.ndarray:
        """Positions of a token's occurrences from number ``first`` up to ``last``, ascending."""
        begin, _ = self._narrow(token, 0, self.size)
        found = begin + np.arange(first, last)
        for level in reversed(range(len(self.ones))):
            bit = token >> (len(self.ones) - 1 - level) & 1
            wanted = found - self.zeros[level] if bit else found
            bounds = np.minimum(np.arange(len(self.ones[level])) * _FRAME * 8, self.size)
            before = self.ones[level] if bit else bounds - self.ones[level]
            frames = np.searchsorted(before, wanted, "right") - 1
            found = np.empty_like(wanted)
            for number in np.unique(frames):
                mine = frames == number
                bits = np.unpackbits(self._frame(level, number), bitorder="little",
                                     count=int(bounds[number + 1] - bounds[number]))
                found[mine] = bounds[number] + np.flatnonzero(bits == bit)[
                    wanted[mine] - before[number]]
        return found

    def select(self, token: int, nth: int) -> int:
        """Position of the nth occurrence (from 0) of a token."""
        if not 0 <= nth < self.count(token):
            raise IndexError(nth)
        return int(self._occurrences(token, nth, nth + 1)[0])

    def positions(self, token: int) -> list[int]:
        """All positions of a token, ascending."""
        return self._occurrences(token, 0, self.count(token)).tolist()

    def ids(self) -> np.ndarray:
        """The whole sequence, put together from the lowest plane upwards."""
        values = np.zeros(self.size, np.uint32)
        for digit, level in enumerate(reversed(range(len(self.ones)))):
            plane = b"".join(
                zstandard.decompress(self._content[a:b])
                for a, b in zip(self._places[level], self._places[level, 1:]))
            bits = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.size,
                                 bitorder="little").view(bool)
            above = np.empty_like(values)
            above[~bits] = values[:self.zeros[level]]
            above[bits] = values[self.zeros[level]:] | np.uint32(1 << digit)
            values = above
        return values
