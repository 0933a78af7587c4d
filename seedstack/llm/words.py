"""Words of many texts at once, as 64-bit hashes.

A word is a run of bytes without ASCII white space (0x20, 0x09 to 0x0D).  Each
byte picks a random number by its place in the word, and a word's hash is their
mixed sum, so different words get equal hashes with a chance of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PLACES = 64
_NUMBERS = np.random.default_rng(7).integers(0, 1 << 64, PLACES * 256, np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of the 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def find_words(raw: np.ndarray, fold: bool = True, between: np.ndarray = SPACE, letters: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First byte and hash of every word of ``raw``.

    ``fold`` lower-cases A-Z, ``between`` marks the bytes that separate words,
    and ``letters`` hashes only so many first characters.
    """
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    space = between[raw]
    begin = ~space
    begin[1:] &= space[:-1]
    at = np.flatnonzero(begin)
    if not len(at):
        return at, np.zeros(0, np.uint64)
    raw, space, start = raw[at[0] :], space[at[0] :], at - at[0]
    place = np.arange(len(raw), dtype=np.int32) - np.repeat(start.astype(np.int32), np.diff(np.r_[start, len(raw)]))
    numbers = _NUMBERS[((place & (PLACES - 1)) << 8) | (LOWER[raw] if fold else raw)]
    numbers[space] = 0
    if letters is not None:
        character = np.cumsum((raw & 0xC0) != 0x80, dtype=np.int32)
        numbers[character - np.repeat(character[start], np.diff(np.r_[start, len(raw)])) >= letters] = 0
    far = np.flatnonzero((place >= PLACES) & ~space)
    if len(far):
        numbers[far] = mixed(numbers[far] + (place[far] // PLACES).astype(np.uint64))
    return at, mixed(np.add.reduceat(numbers, start))


def word_at(raw: bytes, begin: int) -> bytes:
    """The word that begins at the given byte."""
    near = raw[begin : begin + PLACES].split(None, 1)
    return near[0] if len(near) > 1 else raw[begin:].split(None, 1)[0]


def cut(text: bytes, most: int) -> Iterator[bytes]:
    """The text in parts of about ``most`` bytes that end at white space."""
    begin = 0
    while len(text) - begin > most:
        stop = begin + most
        near = np.flatnonzero(SPACE[np.frombuffer(text, np.uint8, most, begin)])
        if len(near):
            stop = begin + int(near[-1]) + 1
        else:
            while stop < len(text) and not SPACE[text[stop]]:
                stop += 1
        yield text[begin:stop]
        begin = stop
    yield text[begin:]


def grouped(texts: Iterable[bytes], most: int) -> Iterator[list[bytes]]:
    """Consecutive texts in groups of about ``most`` bytes."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text) + 1
    if group:
        yield group


def text_words(texts: list[bytes], fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the words of each text."""
    at, hashes = find_words(np.frombuffer(b" ".join(texts), np.uint8), fold)
    stops = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.r_[0, np.searchsorted(at, stops)])


def count_words(texts: list[bytes]) -> np.ndarray:
    """The number of words of each text."""
    space = SPACE[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    ends = np.r_[0, np.cumsum(space[1:] & ~space[:-1])]
    return np.diff(np.r_[0, ends[np.cumsum([len(t) + 1 for t in texts]) - 1]])
