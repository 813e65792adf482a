"""Whole texts as numpy arrays: blocks of bounded size, words and shingles as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

#: Small enough for the arrays of a block to stay in a core's cache.
BLOCK_CHARS = 100_000

#: Bytes that separate words: space and the control characters from tab to carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15


def blocks(texts: Sequence[str | None], max_chars: int = BLOCK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts, nulls as empty ones, in blocks of about `max_chars`, each with the index of its first.
    A longer text makes a block of its own; no text is ever cut."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if held and size + len(text) > max_chars:
            yield first, held
            first, held, size = i, [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64 and of its inverse."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z taken as a-z, and the offsets at which each text's words begin and end.

    The hash of a word is the difference of two prefix sums of byte * base^position, moved to position 0.
    """
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    raw = np.frombuffer(b"\n" + b"\n".join(parts).lower() + b"\n", np.uint8)
    space = _SPACE[raw]
    turns = np.flatnonzero(space[1:] != space[:-1]) + 1
    begins, ends = turns[::2], turns[1::2]
    up, down = _powers(max(1 << 21, 1 << int(len(raw)).bit_length()))
    sums = np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:len(raw)], dtype=np.uint64)
    hashes = mix((sums[ends - 1] - sums[begins - 1]) * down[begins])
    text_ends = np.cumsum([len(p) + 1 for p in parts])
    return hashes, np.concatenate([[0], np.searchsorted(begins, text_ends, side="right")])


def shingles(texts: Sequence[str], size: int) -> list[np.ndarray]:
    """For each text the hashes of its runs of `size` words, in order; of all its words if they are fewer."""
    words, offsets = word_hashes(texts)
    runs = words.copy()
    for i in range(1, size):
        runs[:-i] = runs[:-i] * np.uint64(_BASE) + words[i:]
    runs = mix(runs + np.uint64(size))
    out = []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        if 0 < b - a < size:
            out.append(mix(np.array([hash_run(words[a:b])], np.uint64)))
        else:
            out.append(runs[a:max(a, b - size + 1)])
    return out


def hash_run(words: np.ndarray) -> int:
    """One value for a whole sequence of words."""
    value = len(words)
    for w in words.tolist():
        value = (value * _BASE + w) & 0xFFFFFFFFFFFFFFFF
    return value


def distinct(values: np.ndarray) -> np.ndarray:
    """The values as signed numbers, sorted, each once."""
    values = np.sort(values.view(np.int64))
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
