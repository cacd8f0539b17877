"""Words of many texts at once, as 64-bit codes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of text that are split in one go, which bounds the memory of a Python worker.
SLICE = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over all places."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def joined_codes(*parts: np.ndarray) -> np.ndarray:
    """One code for each row of words, which depends on their order and number."""
    code = np.full(len(parts[0]), len(parts), dtype="u8")
    for part in parts:
        code = mixed(code * FACTOR + part)
    return code


@dataclass
class Words:
    """Words of a slice of texts: their codes, which text they are from, and where they lie in ``data``."""

    data: np.ndarray
    codes: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: int

    def spelled(self, places: np.ndarray) -> list[str]:
        whole = self.data.tobytes()
        return [whole[a:b].decode() for a, b in zip(self.starts[places].tolist(), self.ends[places].tolist())]


def _marked(separators: bytes) -> np.ndarray:
    marks = np.zeros(256, dtype=bool)
    marks[list(separators)] = True
    return marks


def _split(texts: list[bytes], between: np.ndarray) -> Words:
    data = LOWER[np.frombuffer(b"\n".join(texts), dtype=np.uint8)]
    inside = np.concatenate([[False], ~between[data], [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    lengths = ends - starts
    codes = np.zeros(len(starts), dtype="u8")
    # Words are read eight bytes at a time; most end within the first two readings.
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    left, at = np.arange(len(starts)), 0
    while len(left):
        rest = lengths[left] - at
        chunk = eights[starts[left] + at].copy().view("<u8").ravel()
        short = np.minimum(rest, 8).astype("u8")
        chunk &= np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * short)
        codes[left] = mixed(codes[left] * FACTOR + chunk + short)
        left, at = left[rest > 8], at + 8
    borders = np.cumsum([len(t) + 1 for t in texts])
    return Words(data, codes, np.searchsorted(borders, starts, side="right"), starts, ends, len(texts))


def word_slices(texts: Iterable[str | None], separators: bytes = SPACE) -> Iterator[tuple[int, Words]]:
    """The words of the texts, A-Z in lower case, in slices of whole texts; each comes with its first text's place.

    Words are runs of bytes that aren't ``separators``, which must hold the line
    feed.  Null texts have none.
    """
    between, held, size, first = _marked(separators), [], 0, 0
    for text in texts:
        raw = (text or "").encode()
        if held and size + len(raw) > SLICE:
            yield first, _split(held, between)
            first, held, size = first + len(held), [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield first, _split(held, between)
