"""Canonical, length-limited Huffman codes over token ids, packed and decoded with NumPy."""

from __future__ import annotations

import numpy as np

MAX_BITS = 20
BLOCK = 512  # tokens between two checkpoints


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code, the best possible with codes of at most ``limit`` bits; 0 for unused ids.

    Package-merge: each round pairs the cheapest packages and merges the pairs
    with the ids; an id's length is the number of rounds that pick it.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit into codes of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    rounds, packages = [], np.zeros(0)
    for _ in range(limit):
        merged = np.concatenate([weights, packages])
        place = np.argsort(merged, kind="stable")
        rounds.append(place < len(weights))
        merged = merged[place]
        packages = merged[0:len(merged) // 2 * 2:2] + merged[1::2]
    take, bits = 2 * len(weights) - 2, np.zeros(len(weights), np.uint8)
    for is_id in reversed(rounds):
        ids = int(is_id[:take].sum())
        bits[:ids] += 1
        take = 2 * (take - ids)
    lengths[order] = bits
    return lengths


def _canonical(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids by (length, id) and the first code of each, aligned to MAX_BITS."""
    ids = np.flatnonzero(lengths)
    ids = ids[np.argsort(lengths[ids], kind="stable")]
    spans = np.left_shift(1, MAX_BITS - lengths[ids].astype(np.int64))
    return ids, np.cumsum(spans) - spans


def encode(ids: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The packed bits (big-endian 64-bit words) and the bit offset of every block."""
    order, first = _canonical(lengths)
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = first.astype(np.uint64) << np.uint64(64 - MAX_BITS)
    bits = lengths[ids].astype(np.int64)
    ends = np.cumsum(bits)
    starts = ends - bits
    out = np.zeros((int(ends[-1]) + 63) // 64 + 1 if len(ids) else 0, np.uint64)
    if len(ids):
        word, shift = starts >> 6, (starts & 63).astype(np.uint64)
        code = codes[ids]
        begins = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[begins]] = np.bitwise_or.reduceat(code >> shift, begins)
        over = np.flatnonzero((starts & 63) + bits > 64)  # at most one code runs over the end of a word
        out[word[over] + 1] |= code[over] << (np.uint64(64) - shift[over])
    return out.astype(">u8").tobytes(), starts[::BLOCK]


def decode(packed: bytes, offsets: np.ndarray, n: int, lengths: np.ndarray) -> np.ndarray:
    """All ids: every block is followed from its offset, one table lookup per id, all blocks side by side."""
    order, _ = _canonical(lengths)
    spans = np.left_shift(1, MAX_BITS - lengths[order].astype(np.int64))
    table = np.zeros(1 << MAX_BITS, np.uint32)
    table[:spans.sum()] = np.repeat(order.astype(np.uint32) << np.uint32(5) | lengths[order], spans)
    # Past the last id the final block reads padding, which is cut off below.
    words = np.concatenate([np.frombuffer(packed, ">u8").astype(np.uint64),
                            np.zeros(BLOCK * MAX_BITS // 64 + 2, np.uint64)])
    at = offsets.astype(np.int64).copy()
    out = np.empty((min(BLOCK, n), len(at)), np.uint32)
    for row in out:
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        seen = words[word] << shift | words[word + 1] >> np.uint64(1) >> (np.uint64(63) - shift)
        entry = table[(seen >> np.uint64(64 - MAX_BITS)).astype(np.int64)]
        row[:] = entry >> np.uint32(5)
        at += entry & np.uint32(31)
    return out.T.ravel()[:n]
