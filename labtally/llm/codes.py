"""Vectorised text hashing on blocks of texts.

Texts are joined into one array of code points, and words, character runs and
their hashes come from whole-array numpy steps, so the cost per character is a
few nanoseconds in any script.  ``blocks`` bounds the memory: a block holds
``BLOCK_CHARS`` code points, or one text if that is longer.

Text is compared in folded form: letters and digits in lower case, and every
run of other characters as one space.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from hashlib import blake2b

import numpy as np

BLOCK_CHARS = 1 << 18
SPACE = 32

U64 = np.uint64
_GOLDEN = U64(0x9E3779B97F4A7C15)


@cache
def fold_table() -> np.ndarray:
    """Lower-case letter or digit of each code point; 0 for anything else."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalnum():
            table[code] = ord(char.lower()[0])
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


def blocks(texts: Sequence[str | None], size: int = BLOCK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``size`` characters, with the number of the first; null is empty."""
    start, total, block = 0, 0, []
    for number, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if block and total + len(text) > size:
            yield start, block
            start, total, block = number, 0, []
        block.append(text)
        total += len(text)
    if block:
        yield start, block


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, a 0 after each, and the start of each text (one more start at the end)."""
    joined = "\0".join(texts) + "\0"
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), starts


def folded(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded code points of all texts, the start of each text in them, and each one's place in ``code_points``.

    Every text ends with one space and no text starts with one, so an empty
    text is a single space.
    """
    if not len(texts):
        return np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int64)
    codes, starts = code_points(texts)
    letters = fold_table()[codes]
    keep = letters != 0
    keep[1:] |= keep[:-1].copy()  # the first other character after a word stands for its run
    keep[starts[1:] - 1] = True
    last = starts[1:] - 1
    # A text that ends in other characters already has its closing space before the 0.
    places = np.flatnonzero(keep)
    out = letters[places]
    out[out == 0] = SPACE
    double = np.zeros(len(out), bool)
    double[1:] = (out[1:] == SPACE) & (out[:-1] == SPACE)
    closing = np.searchsorted(places, last)
    first = np.concatenate(([0], closing[:-1] + 1))
    double[first] = False
    if double.any():
        kept = ~double
        shift = np.concatenate(([0], np.cumsum(kept)))
        places, out = places[kept], out[kept]
        return out, np.append(shift[first], len(out)), places
    return out, np.append(first, len(out)), places


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every folded word, and the number of the first word of each text (one more at the end)."""
    codes, starts = code_points(texts)
    letters = fold_table()[codes]
    inside = letters != 0
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edge = np.concatenate(([0], edge))
    begins, ends = edge[::2], edge[1::2]
    if not len(begins):
        return np.zeros(0, U64), np.zeros(len(starts), np.int64)
    lengths = ends - begins
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum(), dtype=np.int64)
    place -= np.repeat(first, lengths)
    value = letters[inside].astype(U64) + place.astype(U64) * _GOLDEN
    value = (value ^ (value >> U64(29))) * U64(0xBF58476D1CE4E5B9)
    value ^= value >> U64(32)
    return mix(np.add.reduceat(value, first)), np.searchsorted(begins, starts)


def gram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` code points, by the place where it starts."""
    power = mix(codes.astype(U64) + _GOLDEN)
    total, span, base = None, 0, U64(0x5851F42D4C957F2D)
    # Runs of 1, 2, 4, ... code points are put together to the wanted length.
    run = 1
    with np.errstate(over="ignore"):
        while run <= length:
            if length & run:
                if total is None:
                    total, span = power, run
                else:
                    size = len(power) - span
                    total = total[: max(0, size)] * base + power[span : span + max(0, size)]
                    span += run
            power = power[:-run] * base + power[run:] if len(power) > run else power[:0]
            base = base * base
            run *= 2
    return mix(total[: max(0, len(codes) - length + 1)])


def inside_runs(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the runs of ``length`` that stay inside one item, and the number of them in each item."""
    counts = np.maximum(np.diff(starts) - (length - 1), 0)
    first = np.cumsum(counts) - counts
    places = np.arange(counts.sum()) - np.repeat(first - starts[:-1], counts)
    return places, counts


def min_hashes(values: np.ndarray, counts: np.ndarray, multipliers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash signature of each item under every universal hash permutation; ``counts`` are above 0."""
    small = (values >> U64(32)).astype(np.uint32)
    starts = np.cumsum(counts) - counts
    out = np.empty((len(counts), len(multipliers)), np.uint32)
    scratch = np.empty_like(small)
    for k in range(len(multipliers)):
        np.multiply(small, multipliers[k], out=scratch)
        np.add(scratch, offsets[k], out=scratch)
        out[:, k] = np.minimum.reduceat(scratch, starts)
    return out


def permutations(count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and offsets of ``count`` permutations of the 32-bit values."""
    draw = np.random.default_rng(seed)
    return draw.integers(0, 1 << 31, count, np.uint32) * np.uint32(2) + np.uint32(1), draw.integers(0, 1 << 32, count, np.uint32)


def word_shingles(texts: Sequence[str], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``words`` folded words, and their number in each text (1 at least).

    A shorter text is one shingle of all its words; a text without words is
    one shingle of its own characters, so only equal ones are alike.
    """
    hashes, first = word_hashes(texts)
    sizes = np.diff(first)
    counts = np.maximum(sizes - words + 1, 1)
    starts = np.cumsum(counts) - counts
    out = np.zeros(counts.sum(), U64)
    weights = mix(np.arange(1, words + 1, dtype=U64)) | U64(1)
    if len(hashes) >= words:
        rolled = np.zeros(len(hashes) - words + 1, U64)
        for place, weight in enumerate(weights):
            rolled += hashes[place : place + len(rolled)] * weight
        places, full = inside_runs(first, words)
        out[places - np.repeat(first[:-1] - starts, full)] = rolled[places]
    for text in np.flatnonzero(sizes < words):
        if sizes[text]:
            out[starts[text]] = (hashes[first[text] : first[text + 1]] * weights[: sizes[text]]).sum(dtype=U64)
        else:
            digest = blake2b(texts[text].encode("utf-8", "surrogatepass"), digest_size=8).digest()
            out[starts[text]] = int.from_bytes(digest, "little")
    return mix(out), counts


def char_shingles(texts: Sequence[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` folded characters, and their number in each text (1 at least).

    A shorter text is one shingle; a text without letters or digits is one
    shingle of its own characters, so only equal ones are alike.
    """
    codes, starts, _ = folded(texts)
    sizes = np.diff(starts)
    places, full = inside_runs(starts, length)
    counts = np.maximum(full, 1)
    first = np.cumsum(counts) - counts
    out = np.zeros(counts.sum(), U64)
    out[np.arange(len(places)) + np.repeat(first - (np.cumsum(full) - full), full)] = gram_hashes(codes, length)[places]
    for text in np.flatnonzero(full == 0):
        whole = codes[starts[text] : starts[text + 1]].tobytes() if sizes[text] > 1 else texts[text].encode("utf-8", "surrogatepass")
        out[first[text]] = int.from_bytes(blake2b(whole, digest_size=8).digest(), "little")
    return out, counts
