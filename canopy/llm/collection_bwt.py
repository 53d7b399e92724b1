"""Repeated strings of a small collection, from its Burrows-Wheeler transform.

The transform of the whole collection is built column by column: each round
inserts one symbol of every member, from right to left, and updates the common
prefixes of neighbouring suffixes.  The transform and the prefixes lie in two
files that each round reads and writes from front to back.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np

#: The search for a neighbour ends where the common prefix is at most this long.
#: Prefixes may so be overstated by this much, never understated.
FLOOR = 16
BLOCK = 256
_INSIDE = np.arange(BLOCK, dtype=np.int16)
_ODD = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD,
        0xC4CEB9FE1A85EC53, 0x2545F4914F6CDD1D, 0x9FB21C651E98DF25, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB]


def gram_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every run of ``size`` bytes, doubling the length hashed."""
    h = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(_ODD[0])
    h ^= h >> np.uint64(29)
    have, done, out, level = 1, 0, None, 1
    while True:
        if size & have:
            if out is None:
                out = h
            else:
                most = min(len(out), len(h) - done)
                out = out[:most] * np.uint64(_ODD[-1]) + h[done:done + most]
                out ^= out >> np.uint64(31)
            done += have
        if done == size:
            return out[:len(text) - size + 1] * np.uint64(_ODD[1])
        h = h[:-have] * np.uint64(_ODD[level % len(_ODD)]) + h[have:]
        h ^= h >> np.uint64(32)
        have, level = 2 * have, level + 1


class _Columns:
    """The transform (a byte a suffix) and the common prefixes (two) in a file each."""

    def __init__(self, folder: str):
        self._files = [os.open(os.path.join(folder, name), os.O_RDWR | os.O_CREAT)
                       for name in ("transform", "prefixes")]
        self._rows = 0

    def write(self, transform: np.ndarray, prefixes: np.ndarray) -> None:
        self._rows = len(transform)
        for file, column in zip(self._files, (transform, prefixes)):
            os.pwrite(file, column.data, 0)

    def read(self) -> tuple[np.ndarray, np.ndarray]:
        columns = np.empty(self._rows, np.uint8), np.empty(self._rows, np.uint16)
        for file, column in zip(self._files, columns):
            os.preadv(file, [column.data], 0)
        return columns

    def close(self) -> None:
        for file in self._files:
            os.close(file)


def _ranks(transform: np.ndarray, at: np.ndarray, symbols: np.ndarray, kinds: int) -> np.ndarray:
    """Occurrences of each symbol before its position, and of all lower symbols."""
    n = len(transform)
    blocks = n // BLOCK + 1
    base = np.repeat(np.arange(blocks, dtype=np.int32) * kinds, BLOCK)[:n]
    counts = np.bincount(base + transform, minlength=blocks * kinds).reshape(blocks, kinds)
    before = np.cumsum(counts, axis=0)
    lower = np.cumsum(before[-1]) - before[-1]
    block = at // BLOCK
    padded = np.concatenate([transform, np.zeros(BLOCK, np.uint8)])
    rows = padded[:blocks * BLOCK].reshape(blocks, BLOCK)[block]
    inside = (rows == symbols[:, None]) & (_INSIDE < (at - block * BLOCK)[:, None])
    return (before[block, symbols] - counts[block, symbols] + lower[symbols]
            + np.count_nonzero(inside, axis=1))


def _common(transform: np.ndarray, prefixes: np.ndarray, at: np.ndarray, symbols: np.ndarray, step: int) -> np.ndarray:
    """Least common prefix between a suffix and the nearest one, before (-1) or
    after (1), that the same symbol precedes."""
    least = np.zeros(len(at), np.uint16)
    open_, low = np.arange(len(at)), np.full(len(at), 65535, np.uint16)
    gone, width = 0, 8
    while len(open_):
        offsets = np.arange(gone + 1, gone + width + 1)
        seen = at[open_, None] + step * offsets
        inside = (seen >= 0) & (seen < len(transform))
        seen = np.clip(seen, 0, len(transform) - 1)
        between = prefixes[seen if step > 0 else np.minimum(seen + 1, len(transform) - 1)]
        between = np.where(inside, between, 0)
        running = np.minimum(np.minimum.accumulate(between, axis=1), low[open_, None])
        same = (transform[seen] == symbols[open_, None]) & inside
        hit = same.any(1)
        first = same.argmax(1)
        least[open_] = running[np.arange(len(open_)), np.where(hit, first, -1)]
        low[open_] = running[:, -1]
        open_ = open_[~hit & (running[:, -1] > FLOOR)]
        gone, width = gone + width, min(4 * width, max(512, (1 << 18) // max(1, len(open_))))
    return least


def repeated_windows(members: list[bytes], window: int) -> list[np.ndarray]:
    """For every member, the sorted offsets of those strings of ``window`` bytes
    that also start anywhere else in the collection."""
    order = np.argsort([-len(m) for m in members], kind="stable")
    sizes = np.array([len(members[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    text = np.frombuffer(b"".join(members[i] for i in order), np.uint8)
    count = len(members)
    if not len(text) or sizes[0] < window:
        return [np.empty(0, np.int64)] * count
    ends = starts + sizes
    # Symbols are numbered from 0; the last number stands before a member's start.
    present = np.flatnonzero(np.bincount(text, minlength=256))
    numbers = np.zeros(256, np.uint8)
    numbers[present] = np.arange(len(present))
    coded, end = numbers[text], len(present)

    def symbol_before(which: np.ndarray, length: int) -> np.ndarray:
        """The symbol before the suffix of this length (``end`` if there is none)."""
        return np.where(sizes[which] > length, coded[np.maximum(ends[which] - length - 1, 0)], end).astype(np.uint8)

    with tempfile.TemporaryDirectory() as folder:
        columns = _Columns(folder)
        active = np.arange(count)
        at = np.arange(count)
        columns.write(symbol_before(active, 0), np.zeros(count, np.uint16))
        for length in range(1, int(sizes[0]) + 1):
            transform, prefixes = columns.read()
            going = transform[at] != end
            active, at = active[going], at[going]
            symbols = transform[at]
            new = count + _ranks(transform, at, symbols, end + 1)
            before = _common(transform, prefixes, at, symbols, -1) + np.uint16(1)
            after = _common(transform, prefixes, at, symbols, 1) + np.uint16(1)
            kept = np.ones(len(transform) + len(active), bool)
            kept[new] = False
            wider, longer = np.empty(len(kept), np.uint8), np.empty(len(kept) + 1, np.uint16)
            wider[kept], longer[:-1][kept] = transform, prefixes
            wider[new] = symbol_before(active, length)
            longer[new + 1] = after
            longer[new] = before
            columns.write(wider, longer[:-1])
            at = new
        transform, prefixes = columns.read()
        columns.close()

    # Walk every member through the finished transform to name its suffixes.
    follow = np.empty(len(transform), np.int64)
    follow[np.argsort(transform, kind="stable")] = np.arange(len(transform)) + count
    offset = np.full(len(transform), -1, np.int64)
    active, at, length = np.arange(count), np.arange(count), 0
    while len(active):
        going = transform[at] != end
        active, at, length = active[going], follow[at[going]], length + 1
        offset[at] = np.where(length >= window, ends[active] - length, -1)
    near = np.flatnonzero((prefixes[1:] >= window) & (offset[1:] >= 0) & (offset[:-1] >= 0))
    hashes = gram_hashes(text, window)
    near = near[hashes[offset[near]] == hashes[offset[near + 1]]]  # prefixes may be overstated by FLOOR
    found = np.unique(np.concatenate([offset[near], offset[near + 1]]))
    cuts = np.searchsorted(found, np.concatenate([starts, [len(text)]]))
    out: list[np.ndarray] = [np.empty(0, np.int64)] * count
    for i, member in enumerate(order):
        out[member] = found[cuts[i]:cuts[i + 1]] - starts[i]
    return out
