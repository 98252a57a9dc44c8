"""Suffix arrays of byte strings by induced sorting, with NumPy.

A suffix is of type S if it is smaller than its successor, else of type L.  The
leftmost S suffixes (LMS) are sorted first: one induction orders the substrings
between them, these get names, and the string of names is sorted in turn.  A
second induction derives the order of all suffixes from theirs.  An induction
goes through the buckets of equal first bytes and handles a bucket's entries
together.
"""

from __future__ import annotations

import numpy as np

BYTES = 256


def _types(s: np.ndarray) -> np.ndarray:
    """True for S: the next different byte is larger.  The end counts as smallest."""
    last = np.flatnonzero(np.append(s[1:] != s[:-1], True))
    smaller = np.append(s[last[:-1]] < s[last[:-1] + 1], False)
    return np.repeat(smaller, np.diff(last, prepend=-1))


def _ranks(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stable order by byte, each entry's place among equal bytes in that order, and the bytes' counts."""
    order = np.argsort(chars, kind="stable")
    count = np.bincount(chars, minlength=BYTES)
    return order, np.arange(len(chars)) - np.repeat(np.cumsum(count) - count, count), count


def _induce(s: np.ndarray, small: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """The suffixes in the order that ``lms``, the LMS suffixes in their order, implies."""
    sizes = np.bincount(s, minlength=BYTES)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    out = np.full(len(s), -1, np.int32)
    order, rank, held = _ranks(s[lms])
    chars = s[lms][order]
    out[ends[chars] - held[chars] + rank] = lms[order]
    present = np.flatnonzero(sizes)

    heads = starts.copy()
    out[heads[s[-1]]] = len(s) - 1
    heads[s[-1]] += 1

    def to_heads(entries: np.ndarray) -> None:
        before = entries[entries > 0] - 1
        before = before[~small[before]]
        if len(before):
            order, rank, count = _ranks(s[before])
            before = before[order]
            out[heads[s[before]] + rank] = before
            heads[:] += count

    for c in present:
        done = starts[c]
        while done < heads[c]:
            done, low = heads[c], done
            to_heads(out[low:done])
        to_heads(out[ends[c] - held[c] : ends[c]])

    tails = ends.copy()

    def to_tails(entries: np.ndarray) -> None:
        before = entries[entries > 0][::-1] - 1
        before = before[small[before]]
        if len(before):
            order, rank, count = _ranks(s[before])
            before = before[order]
            out[tails[s[before]] - 1 - rank] = before
            tails[:] -= count

    for c in present[::-1]:
        done = ends[c]
        while done > tails[c]:
            done, high = tails[c], done
            to_tails(out[done:high])
        to_tails(out[starts[c] : heads[c]])
    return out


def _names(s: np.ndarray, lms: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Number the LMS substrings by their order, equal ones alike; in text order."""
    length = np.zeros(len(s), np.int32)
    length[lms] = np.diff(lms, append=len(s)) + 1
    a, b = ordered[:-1], ordered[1:]
    same = (length[a] == length[b]) & (np.maximum(a, b) != lms[-1])
    open_, k = np.flatnonzero(same), 0
    while len(open_):
        equal = s[a[open_] + k] == s[b[open_] + k]
        same[open_[~equal]] = False
        open_ = open_[equal]
        k += 1
        open_ = open_[length[a[open_]] > k]
    names = np.zeros(len(s), np.int32)
    names[ordered] = np.append(0, np.cumsum(~same))
    return names[lms]


def _sort_names(names: np.ndarray, reach: int) -> np.ndarray:
    """Order the suffixes of a string of names by their first ``reach`` names: neighbours are joined to new names."""
    rank, step = names.astype(np.int64), 1
    while step < reach and rank.max() + 1 < len(rank):
        key = rank * (len(rank) + 1)
        key[:-step] += rank[step:] + 1
        _, rank = np.unique(key, return_inverse=True)
        step *= 2
    return np.argsort(rank, kind="stable")


def suffix_array(s: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``s`` (uint8) in the order of their first ``depth`` bytes at least."""
    if len(s) < 2:
        return np.arange(len(s), dtype=np.int32)
    small = _types(s)
    lms = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    if len(lms) > 1:
        is_lms = np.zeros(len(s), bool)
        is_lms[lms] = True
        first = _induce(s, small, lms)
        # LMS suffixes are at least two bytes apart.
        lms = lms[_sort_names(_names(s, lms, first[is_lms[first]]), depth // 2 + 2)]
    return _induce(s, small, lms)


def common_prefixes_reach(s: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes share their first ``length`` bytes (8 or more) with another one.

    Common prefixes are taken in the order of the text, not of the suffix array:
    each suffix is compared with the one before it in the array.
    """
    before = np.full(len(s), -1, np.int64)
    before[order[1:]] = order[:-1]
    wide = np.zeros(len(s) + 8, np.uint64)
    for i in range(8):
        wide[: len(s) - i] |= s[i:].astype(np.uint64) << np.uint64(8 * i)
    here = np.flatnonzero((before >= 0) & (np.maximum(before, np.arange(len(s))) + length <= len(s)))
    for k in [*range(0, length - 8, 8), length - 8]:
        here = here[wide[here + k] == wide[before[here] + k]]
    out = np.zeros(len(s), bool)
    out[here] = True
    out[before[here]] = True
    return out
