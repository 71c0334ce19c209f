"""Names of substrings: 64-bit polynomial hashes that compose, computed with NumPy.

A sequence of symbols (bytes, or words already turned into numbers) gets
prefix sums once; the name of any substring is then one subtraction and one
product. Names compose as in prefix doubling: the name of a string is a
function of the names of its two halves.

Windows of a fixed length are handled in segments. Each window picks an
anchor, the gram with the smallest hash among the grams inside it, so equal
windows always pick equal anchors at equal offsets. Neighbouring windows
mostly share their anchor; such a run is one segment, which keeps the data
that leaves a task to about two rows per window length instead of one row
per position.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = 24
_LONG_WORD = 24  # bytes
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_VALUES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 2**bits of each."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(1 << bits, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(17, int(n).bit_length()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole word (a bijection on 64-bit values)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_symbols(text: str | bytes | None) -> np.ndarray:
    """The UTF-8 bytes of a text as an array; null is empty."""
    raw = b"" if text is None else text.encode("utf-8") if isinstance(text, str) else text
    return np.frombuffer(raw, np.uint8)


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums over bytes."""
    return prefix_sums(_BYTE_VALUES[data])


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Prefix sums that ``names`` reads; one more value than there are symbols."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(len(symbols) + 1)[0][:len(symbols)], out=sums[1:])
    return sums


def names(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The names of the substrings [start, end), alike wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


def gram_names(sums: np.ndarray, length: int) -> np.ndarray:
    """The names of all substrings of one length, by start position."""
    n = len(sums) - length
    return mix((sums[length:] - sums[:n]) * powers(len(sums))[1][:n])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word: runs of bytes other than ASCII white space."""
    outside = np.ones(len(data) + 2, bool)
    outside[1:-1] = _SPACE[data]
    edges = np.flatnonzero(outside[1:] != outside[:-1])
    return edges[::2], edges[1::2]


def names_of_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One name for each word [start, end).

    Long words get a digest: sums of powers are equal for some pairs of long
    strings that repeat two symbols in a regular pattern.
    """
    found = names(byte_sums(data), start, end)
    for i in np.flatnonzero(end - start > _LONG_WORD).tolist():
        found[i] = int.from_bytes(hashlib.blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest(), "little")
    return found


def word_names(data: np.ndarray) -> np.ndarray:
    """One name per word of a text."""
    return names_of_words(data, *word_spans(data))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, in time linear in the input."""
    n = len(x)
    blocks = -(-n // width)
    padded = np.full(blocks * width, _MASK, np.uint64)
    padded[:n] = x
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def segments(sums: np.ndarray, window: int, gram: int,
             tile: int = 1 << 20) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: first and last start, anchor's place, its name, extent's name.

    The place is counted from the first start.

    The extent is everything the run's windows cover, named together with the
    anchor's place in it. Long inputs are worked through in tiles, so the
    working memory does not follow the longest text.
    """
    n = len(sums) - 1
    found = []
    for at in range(0, n - window + 1, tile):
        count = min(tile, n - window + 1 - at)
        part = sums[at:at + count + window]
        grams = gram_names(part, gram)
        if at:  # names do not depend on where the tile starts once rescaled
            grams = names(sums, np.arange(at, at + len(grams)), np.arange(at + gram, at + gram + len(grams)))
        place = np.arange(len(grams), dtype=np.uint64)
        packed = (grams & np.uint64(_MASK << _POSITION_BITS & _MASK)) | place
        anchor = (_sliding_min(packed, window - gram + 1) & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        anchor = anchor[first]
        extent = names(sums, first + at, last + at + window) + (anchor - first).astype(np.uint64)
        found.append((first + at, last + at, anchor - first, grams[anchor], extent))
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    return tuple(np.concatenate(c) for c in zip(*found))
