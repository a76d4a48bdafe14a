"""Words of many texts at once, as numpy arrays.

Texts arrive as Arrow columns.  Their UTF-8 bytes lie one after another in one
buffer, so words are found and hashed for thousands of texts in a few array
operations, without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20240229)
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: All of ASCII but letters and digits.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False

LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_runs(texts: pa.Array, most_bytes: int = 1 << 20, most_rows: int = 2000) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of rows that fit in memory as arrays.

    Yields the rows of a run, their bytes and the offsets of the texts in these
    bytes (one more than rows).  A null text has no bytes; a text longer than
    ``most_bytes`` is a run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
        stop = min(max(stop, start + 1), start + most_rows, len(texts))
        yield slice(start, stop), data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (exclusive) and text of every word: a run of bytes that are no separators."""
    inside = ~separators[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    goes_on = np.zeros(len(data) + 1, bool)
    goes_on[1:-1] = inside[:-1] & inside[1:]
    goes_on[edges] = False
    starts = np.flatnonzero(inside & ~goes_on[:-1])
    ends = np.flatnonzero(inside & ~goes_on[1:]) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if n > len(_powers):
        n = max(n, 1 << 20)
        inverse = np.uint64(pow(int(MULTIPLIER), -1, 2**64))
        _powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, MULTIPLIER)]), dtype=np.uint64)
        _inverses = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, inverse)]), dtype=np.uint64)
    return _powers, _inverses


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of values, wherever it stands."""
    powers, inverses = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A hash of the bytes of each word; ``codes=LOWER_CODES`` takes A-Z as a-z."""
    return run_hashes(codes[data], starts, ends)


def window_hashes(hashes: np.ndarray, texts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the place of their first words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = (total + hashes[k : k + n]) * MULTIPLIER
    first = np.flatnonzero(texts[:n] == texts[size - 1 :])
    return mixed(total[first]), first


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of UTF-8 bytes and the offsets of the texts counted in characters."""
    lead = (data & 0xC0) != 0x80
    at = np.flatnonzero(lead)
    out = data[at].astype(np.uint32)
    wide = np.flatnonzero(out >= 0xC0)
    if len(wide):
        padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32) & 0x3F
        first, place = out[wide], at[wide]
        two = ((first & 0x1F) << 6) | padded[place + 1]
        three = ((first & 0x0F) << 12) | (padded[place + 1] << 6) | padded[place + 2]
        four = ((first & 0x07) << 18) | (padded[place + 1] << 12) | (padded[place + 2] << 6) | padded[place + 3]
        out[wide] = np.minimum(np.where(first < 0xE0, two, np.where(first < 0xF0, three, four)), 0x10FFFF)
    return out, np.searchsorted(at, offsets)
