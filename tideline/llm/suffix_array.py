"""Suffix arrays by induced sorting, with permuted common prefixes.

The steps work on whole arrays.  A suffix is smaller or larger than the one
after it; where a smaller one follows a larger one, a leftmost smaller (LMS)
substring begins.  Sorting these few substrings induces the order of all
suffixes, one bucket of equal first bytes after the other.
"""

from __future__ import annotations

import numpy as np

from tideline.llm.words import prefix_sums, stretch_hashes


def _smaller(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the last is larger."""
    n = len(text)
    steps = np.flatnonzero(text[1:] != text[:-1])  # a run of equal bytes is decided at its end
    rises = np.append(text[steps] < text[steps + 1], False)
    return rises[np.searchsorted(steps, np.arange(n))]


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """The order of all suffixes that the order of the LMS suffixes induces."""
    symbols = np.unique(text)
    seeds = {int(c): lms[text[lms] == c] for c in symbols}
    larger: dict[int, list[np.ndarray]] = {int(c): [] for c in symbols}
    lower: dict[int, list[np.ndarray]] = {int(c): [] for c in symbols}

    def send(found: np.ndarray, want: bool, to: dict[int, list[np.ndarray]]) -> None:
        """Hand the suffixes before ``found`` to the buckets of their first bytes, in order."""
        before = found[found > 0] - 1
        before = before[smaller[before] == want]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        for part in np.split(before, cuts) if len(before) else ():
            to[int(text[part[0]])].append(part)

    # The last suffix is larger than the empty one and the first of its bucket.
    larger[int(text[-1])].append(np.array([len(text) - 1]))
    for c in map(int, symbols):
        k = 0
        while k < len(larger[c]):  # grows while a run of equal bytes lasts
            wave, k = np.concatenate(larger[c][k:]), len(larger[c])
            send(wave, False, larger)
        send(seeds[c], False, larger)
    for c in map(int, symbols[::-1]):
        k = 0
        while k < len(lower[c]):
            wave, k = np.concatenate(lower[c][k:]), len(lower[c])
            send(wave, True, lower)
        if larger[c]:
            send(np.concatenate(larger[c])[::-1], True, lower)
    return np.concatenate([x for c in map(int, symbols) for x in (*larger[c], *(p[::-1] for p in reversed(lower[c])))])


def _sorted_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of the string of names: ranks of doubled length
    until all differ."""
    n, step, rank = len(names), 1, names.astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.zeros(n, np.int64)
        rank[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        if rank[order[-1]] == n - 1 or step >= n:
            return order
        step *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` (bytes) in ascending order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    smaller = _smaller(text)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(lms) > 1:
        order = _induce(text, smaller, lms)
        is_lms = np.zeros(n, bool)
        is_lms[lms] = True
        order = order[is_lms[order]]
        # Equal substrings, up to the next LMS position, get equal names.
        end = np.minimum(np.append(lms[1:] + 1, n), n)
        place = np.searchsorted(lms, order)
        value = stretch_hashes(prefix_sums(text), order, end[place])
        value = value + (end[place] - order).astype(np.uint64)
        new = np.append(False, (value[1:] != value[:-1]) | (place[1:] == len(lms) - 1) | (place[:-1] == len(lms) - 1))
        names = np.zeros(len(lms), np.int64)
        names[place] = np.cumsum(new)
        lms = order if names.max() == len(lms) - 1 else lms[_sorted_names(names)]
    return _induce(text, smaller, lms)


def common_prefixes(text: np.ndarray, order: np.ndarray, least: int = 0) -> np.ndarray:
    """For each position in text order, the length of the longest common prefix
    of its suffix and the one before it in ``order`` (the first: 0).

    From one position to the next this falls by one as long as the bytes before
    both suffixes agree, so it is computed only where they don't.  Lengths
    below ``least`` may come out as smaller ones.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    starts = (before <= 0) | (at == 0)
    inner = np.flatnonzero(~starts)
    starts[inner] = text[inner - 1] != text[before[inner] - 1]
    # The predecessor must move along too.
    starts[1:] |= before[1:] != before[:-1] + 1
    here = np.flatnonzero(starts)
    there, sums = before[here], prefix_sums(text)

    def same(k: np.ndarray, size: np.ndarray) -> np.ndarray:
        return stretch_hashes(sums, here[k], here[k] + size) == stretch_hashes(sums, there[k], there[k] + size)

    k = np.flatnonzero((there >= 0) & (np.maximum(here, there) + least <= n))
    k = k[same(k, np.full(len(k), least))] if least else k
    low, high = np.full(len(k), least), n - np.maximum(here, there)[k]
    while (low < high).any():
        middle = (low + high + 1) // 2
        fits = same(k, middle)
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    since = np.maximum.accumulate(np.where(starts, at, 0))
    value = np.zeros(n, np.int64)
    value[here[k]] = low
    return np.maximum(value[since] - (at - since), 0)


def repeated(text: np.ndarray, length: int) -> np.ndarray:
    """True where the ``length`` bytes from a position also start elsewhere."""
    if not len(text):
        return np.zeros(0, bool)
    order = suffix_array(text)
    long = common_prefixes(text, order, length) >= length
    found = long.copy()
    found[order[:-1]] |= long[order[1:]]
    return found
