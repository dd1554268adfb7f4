"""Words of many texts at once: lower-cased, split and hashed in numpy.

A word hash depends on the word's bytes alone, so tasks on different machines
agree without sharing a vocabulary.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from landlens.functions.scrambling import mix

BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_table(is_word) -> bytes:
    """A ``bytes.translate`` table: A-Z to a-z, bytes that fail ``is_word`` to a space."""
    lower = [b + 32 if 65 <= b <= 90 else b for b in range(256)]
    return bytes(b if is_word(b) else 32 for b in lower)


#: Words are runs of ASCII letters, digits and any non-ASCII character.
LETTERS_AND_DIGITS = byte_table(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)
#: Words are runs of anything but ASCII white space.
NOT_SPACE = byte_table(lambda b: b != 32 and not 9 <= b <= 13)


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def range_hashes(block: np.ndarray):
    """A function of (starts, ends) that hashes those byte ranges of the block, each in constant time."""
    size = max(2 * BLOCK, 1 << len(block).bit_length())
    sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[block] * _powers(_BASE, size)[: len(block)], out=sums[1:])
    back = _powers(_INVERSE, size)
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * back[starts])


def hashed_words(texts: list[str | None], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words in order, and how many words each text has."""
    return hashed_words_and_tails(texts, table)[:2]


def hashed_words_and_tails(texts: list[str | None], table: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``hashed_words``, and the last two bytes of each word as one number."""
    cleaned = [utf8(t).translate(table) for t in texts]
    text_ends = np.cumsum([len(c) + 1 for c in cleaned])
    joined = b" ".join(cleaned) + b" "
    hashes, positions, tails, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    while at < len(joined):
        end = joined.find(b" ", min(at + BLOCK, len(joined) - 1)) + 1
        block = np.frombuffer(joined, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(block != 32, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        hashes.append(range_hashes(block)(starts, ends))
        positions.append(starts + at)
        tails.append(block[ends - 1].astype(np.int64) * 256 + block[np.maximum(ends - 2, starts)])
        at = end
    in_text = np.searchsorted(text_ends, np.concatenate(positions), "right")
    return np.concatenate(hashes), np.bincount(in_text, minlength=len(texts)), np.concatenate(tails)


def batches_of_texts(texts: list[str | None], chars: int = BLOCK):
    """Slices of the list that hold about ``chars`` characters each (one text at least)."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "") + 1
        if held >= chars:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
