"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Text bytes hashed at once.
CHUNK = 1 << 20

_random = np.random.default_rng(41)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(29)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word; words are separated by ASCII white space."""
    raw = np.frombuffer(data, np.uint8)
    space = np.concatenate([[True], _SPACE[raw], [True]])
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:])
    powers = np.full(len(raw) + 1, _BASE, np.uint64)
    powers[0] = 1
    inverse = np.full(len(raw) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    total = np.append(np.uint64(0), np.cumsum(_BYTE[raw] * np.cumprod(powers)[:-1], dtype=np.uint64))
    return starts, _mix((total[ends] - total[starts]) * np.cumprod(inverse)[starts])


def shingle_sets(texts: list[str], width: int = 5) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, ascending.

    A-Z count as lower case.  A text of fewer than ``width`` words has its
    whole sequence as one shingle; a text without words has none.
    """
    part: list[bytes] = []
    size = 0
    for text in texts:
        part.append(text.encode().lower())
        size += len(part[-1]) + 1
        if size > CHUNK:
            yield from _sets(part, width)
            part, size = [], 0
    yield from _sets(part, width)


def _sets(part: list[bytes], width: int) -> Iterator[np.ndarray]:
    if not part:
        return
    starts, words = word_hashes(b"\n".join(part))
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(p) + 1 for p in part)]))
    n = max(0, len(words) - width + 1)
    joined = np.zeros(n, np.uint64)
    for j in range(width):
        joined += words[j : j + n] * _PLACE[j]
    joined = _mix(joined)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            yield np.unique(joined[a : b - width + 1])
        elif b > a:
            # One shingle of fewer words: its length takes part in the hash.
            short = (words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64, keepdims=True)
            yield _mix(short + _PLACE[[width + b - a]])
        else:
            yield np.empty(0, np.uint64)
