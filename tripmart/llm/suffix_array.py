"""Suffix arrays of byte strings by induced sorting, and where suffixes share long prefixes.

A suffix is smaller or larger than the one after it. Smaller suffixes whose left
neighbour is larger cut the text into short substrings. These are sorted and
named, then names of neighbouring substrings are put together, twice as many
each time, until the names tell all these suffixes apart. Two passes over the
256 buckets of first bytes then induce the order of all other suffixes: a
suffix's place follows from that of the one after it.

Orders are exact in the first ``depth`` bytes; suffixes that agree in those are
next to each other in any order. Each step handles many suffixes at once.
"""

from __future__ import annotations

import numpy as np

WORD = 8  # bytes compared at once
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros beyond the end."""
    padded = np.concatenate([text, np.zeros(WORD - 1, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, WORD).copy().view(">u8").ravel().astype(np.uint64)


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later; the end is smaller than any byte."""
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)  # of runs of one byte
    rising = np.append(text[ends[:-1] + 1] > text[ends[:-1]], False)
    return np.repeat(rising, np.diff(ends, prepend=-1))


def _refine(rank: np.ndarray, members: np.ndarray, keys: np.ndarray) -> None:
    """Order equally ranked members by their keys; a rank is the place of the first of its equals."""
    order = np.lexsort((keys, rank[members]))
    members, keys = members[order], keys[order]
    old = rank[members]
    place = np.arange(len(members))
    other_rank = np.append(True, old[1:] != old[:-1])
    other_key = other_rank | np.append(True, keys[1:] != keys[:-1])
    first, own = (np.maximum.accumulate(np.where(new, place, 0)) for new in (other_rank, other_key))
    rank[members] = old + own - first


def _sort_starts(text_length: int, starts: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """The leftmost-smaller suffixes in order, told apart by at least ``depth`` bytes."""
    n = len(starts)
    stops = np.append(starts[1:] + 1, text_length)  # a substring ends with the first byte of the next
    rank = np.zeros(n, dtype=np.int64)
    longest = min(int((stops - starts).max(initial=0)), depth + WORD)
    for done in range(0, longest, WORD):
        unsure = np.zeros(n, dtype=bool)
        unsure[rank[stops - starts > done]] = True
        members = np.flatnonzero(unsure[rank] & (np.bincount(rank, minlength=n)[rank] > 1))
        if not len(members):
            break
        # Of two substrings, one of which begins with the other, the longer one is smaller: it goes on falling.
        left = np.clip(stops[members] - starts[members] - done, 0, WORD)
        beyond = np.where(left > 0, ALL >> (np.minimum(left, WORD - 1) * 8).astype(np.uint64), ALL)
        beyond[(left == WORD) | (members == n - 1)] = 0  # the last one ends with the text, which is smaller than any byte
        _refine(rank, members, words[np.minimum(starts[members] + done, text_length - 1)] | beyond)
    together = 1
    ends = np.append(starts, text_length)
    while True:
        covered = ends[np.minimum(np.arange(n) + together, n)] - starts
        members = np.flatnonzero((np.bincount(rank, minlength=n)[rank] > 1) & (covered < depth))
        if not len(members):
            return starts[np.argsort(rank, kind="stable")]
        _refine(rank, members, np.append(rank, -1)[np.minimum(members + together, n)])
        together *= 2


def suffix_array(text: np.ndarray, depth: int, words: np.ndarray | None = None) -> np.ndarray:
    """The starts of all suffixes of ``text`` (bytes), in order of their first ``depth`` bytes at least."""
    n = len(text)
    if not n:
        return np.zeros(0, dtype=np.int64)
    smaller = smaller_than_next(text)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    seeds = _sort_starts(n, starts, words_at(text) if words is None else words, depth)
    seed_bounds = np.searchsorted(text[seeds], np.arange(257))
    array = np.empty(n, dtype=np.int64)
    last = np.cumsum(np.bincount(text, minlength=256))
    first = np.append(0, last[:-1])
    head, tail = first.copy(), last.copy()

    def induce(sorted_suffixes: np.ndarray, to_heads: bool) -> None:
        before = sorted_suffixes[sorted_suffixes > 0] - 1
        before = before[smaller[before] != to_heads]
        order = np.argsort(text[before], kind="stable")
        before = before[order]
        found = np.bincount(text[before], minlength=256)
        among = np.arange(len(before)) - (np.cumsum(found) - found)[text[before]]
        if to_heads:
            array[head[text[before]] + among] = before
            head[:] += found
        else:
            array[tail[text[before]] - 1 - among] = before
            tail[:] -= found

    induce(np.array([n]), to_heads=True)
    for byte in range(256):
        done = first[byte]
        while done < head[byte]:
            done, block = head[byte], array[done : head[byte]]
            induce(block, to_heads=True)
        induce(seeds[seed_bounds[byte] : seed_bounds[byte + 1]], to_heads=True)
    for byte in range(255, -1, -1):
        done = last[byte]
        while tail[byte] < done:
            done, block = tail[byte], array[tail[byte] : done][::-1]
            induce(block, to_heads=False)
        induce(array[first[byte] : head[byte]][::-1], to_heads=False)
    return array


def common_prefixes(text: np.ndarray, array: np.ndarray, depth: int, words: np.ndarray) -> np.ndarray:
    """For each suffix, in the order of the text, how many bytes it shares with the one before it in ``array``.

    Neighbours in the text mostly have neighbours before them in the array, so
    only the last of such a run is compared, up to ``depth`` bytes or a little
    more; the others share one byte more each.
    """
    n = len(text)
    before = np.empty(n, dtype=np.int64)
    before[array[0]] = -1
    before[array[1:]] = array[:-1]
    place = np.arange(n)
    same = (before >= 0) & (text == text[before])
    runs_on = np.append((before[1:] == before[:-1] + 1) & (before[:-1] >= 0), False)
    shared = np.zeros(n, dtype=np.int64)
    compared = np.flatnonzero(same & ~runs_on)
    for done in range(0, depth, WORD):
        a, b = compared + done, before[compared] + done
        inside = np.maximum(a, b) < n
        compared, a, b = compared[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        equal = sum((differ >> np.uint64(8 * i) == 0).astype(np.int64) for i in range(WORD))
        shared[compared] += np.minimum(equal, n - np.maximum(a, b))
        compared = compared[equal == WORD]
        if not len(compared):
            break
    stop = np.where(~same | ~runs_on, place, n - 1)
    stop = np.minimum.accumulate(stop[::-1])[::-1]
    return stop - place + shared[stop]


def later_occurrences(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of ``starts`` (ascending) whose string of ``length`` bytes begins at an earlier one, too."""
    if len(starts) < 2:
        return starts[:0]
    words = words_at(text)
    array = suffix_array(text, length, words)
    group = np.cumsum(common_prefixes(text, array, length, words)[array] < length)
    wanted = np.zeros(len(text), dtype=bool)
    wanted[starts] = True
    chosen = wanted[array]
    array, group = array[chosen], group[chosen]
    begins = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    earliest = np.repeat(np.minimum.reduceat(array, begins), np.diff(np.append(begins, len(array))))
    return np.sort(array[array != earliest])
