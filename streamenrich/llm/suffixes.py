"""Suffix arrays by induced sorting, with each step done on whole arrays.

A suffix is small (S) if it sorts before the one that starts a character later, else large (L). The
leftmost small ones (after a large one) are sorted first; the order of all others follows from
theirs in two passes over the characters.
"""

from __future__ import annotations

import numpy as np


def small_suffixes(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is small; the last one is."""
    step = np.sign(np.diff(text.astype(np.int32)))
    place = np.where(step != 0, np.arange(len(step)), len(step))
    following = np.minimum.accumulate(place[::-1])[::-1]
    return np.append(np.append(step, -1)[following] > 0, True)


def _deal(buckets: list[list[np.ndarray]], suffixes: np.ndarray, first: np.ndarray) -> None:
    """Append suffixes to the buckets of their first characters, in their order."""
    order = np.argsort(first, kind="stable")
    suffixes, first = suffixes[order], first[order]
    edges = np.flatnonzero(np.diff(first)) + 1
    for part, c in zip(np.split(suffixes, edges), first[np.append(0, edges)].tolist()):
        buckets[c].append(part)


def _pass(text: np.ndarray, wanted: np.ndarray, given: list[np.ndarray], up: bool,
          ) -> list[np.ndarray]:
    """Induce the order of the wanted suffixes from ``given`` ones, bucket by bucket.

    Each placed suffix places the one before it, if wanted, in the bucket of its first character.
    Upwards these are at least the present character, downwards at most.
    """
    buckets: list[list[np.ndarray]] = [[] for _ in given]
    done = [np.zeros(0, np.int64)] * len(given)
    for c in range(len(given)) if up else range(len(given) - 1, -1, -1):
        wave, placed = buckets[c], []
        while wave:
            suffixes = np.concatenate(wave)
            placed.append(suffixes)
            before = suffixes[suffixes > 0] - 1
            before = before[wanted[before]]
            first = text[before]
            same = first == c
            wave = [before[same]] if same.any() else []
            if not same.all():
                _deal(buckets, before[~same], first[~same])
        if placed:
            done[c] = np.concatenate(placed)
        source = given[c]
        before = source[source > 0] - 1
        before = before[wanted[before]]
        if len(before):
            _deal(buckets, before, text[before])
    return done


def induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray, size: int) -> np.ndarray:
    """Order of all suffixes from that of the leftmost small ones."""
    start: list[list[np.ndarray]] = [[] for _ in range(size)]
    _deal(start, leftmost, text[leftmost])
    none = np.zeros(0, np.int64)
    given = [np.concatenate(x) if x else none for x in start]
    large = _pass(text, ~small, given, True)
    few = _pass(text, small, [x[::-1] for x in large], False)
    # The end of the text has no suffix after it to place it.
    last = len(text) - 1
    few[text[last]] = np.append(few[text[last]], last)
    return np.concatenate([part for c in range(size) for part in (large[c], few[c][::-1])])


def suffix_array(text: np.ndarray, size: int, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` characters.

    Characters are below ``size``; the last is 0 and the one before it isn't. The leftmost small suffixes are sorted by
    their substrings up to the next one; equal substrings are then told apart by those after them,
    over twice as many in each turn.
    """
    small = small_suffixes(text)
    places = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(places) < 2:
        return induce(text, small, places, size)
    order = induce(text, small, places, size)
    leftmost = np.zeros(len(text), bool)
    leftmost[places] = True
    order = order[leftmost[order]]
    # Name the substrings in their order; equal neighbours get the same name.
    length = np.diff(np.append(places, len(text) - 1)) + 1
    number = np.zeros(len(text), np.int64)
    number[places] = np.arange(len(places))
    size_of = length[number[order]]
    equal = size_of[1:] == size_of[:-1]
    active = np.flatnonzero(equal)
    offset = 0
    while len(active):
        active = active[offset < size_of[active]]
        differs = text[order[active] + offset] != text[order[active + 1] + offset]
        equal[active[differs]] = False
        active, offset = active[~differs], offset + 1
    names = np.empty(len(places), np.int64)
    names[number[order]] = np.append(0, np.cumsum(~equal))
    # A substring spans at least two characters, so this many cover the depth.
    reach = 1
    while reach < depth and names.max() + 1 < len(names):
        after = np.append(names[reach:] + 1, np.zeros(min(reach, len(names)), np.int64))
        _, names = np.unique(names * (len(names) + 1) + after, return_inverse=True)
        reach *= 2
    return induce(text, small, places[np.argsort(names, kind="stable")], size)
