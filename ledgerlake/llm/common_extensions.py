"""How far a sequence goes on alike from any two of its places.

Only the suffixes that start at places of a difference cover are sorted.  Any
two places reach such places together after a few steps, so a question compares
a few values and then looks up the least common length of neighbouring sorted
suffixes between the two.
"""

from __future__ import annotations

import numpy as np

# Each difference modulo PERIOD occurs between two members of COVER.
PERIOD = 13
COVER = (0, 1, 3, 9)
_STEPS = np.array(
    [[next(k for k in range(PERIOD) if {(a + k) % PERIOD, (b + k) % PERIOD} <= set(COVER)) for b in range(PERIOD)] for a in range(PERIOD)]
)


class CommonExtensions:
    """Answers for ``values``, whole numbers from 0."""

    def __init__(self, values: np.ndarray):
        self.length = len(values)
        # Values of their own at the end stop every comparison there.
        ends = np.arange(2 * PERIOD) + (int(values.max()) + 1 if len(values) else 0)
        self.values = np.concatenate([values, ends]).astype(np.int64)
        places = np.arange(self.length + PERIOD)
        self.places = places[np.isin(places % PERIOD, COVER)]
        self.sample = np.full(len(self.values) + 1, -1)
        self.sample[self.places] = np.arange(len(self.places))
        self._sort()

    def _sort(self) -> None:
        """Rank samples by their first PERIOD values, then by twice as many, until all differ."""
        windows = np.lib.stride_tricks.sliding_window_view(self.values, PERIOD)[self.places]
        most = int(self.values.max()) + 1
        per_key = max(62 // most.bit_length(), 1)
        rank, tied = np.zeros(len(windows), np.int64), np.arange(len(windows))
        for first in range(0, PERIOD, per_key):
            key = np.zeros(len(tied), np.int64)
            for column in range(first, min(first + per_key, PERIOD)):
                key = key * most + windows[tied, column]
            rank, tied = _refine(rank, tied, key)
        ranks, step = [rank], PERIOD
        while len(tied):
            ahead = self.sample[np.minimum(self.places[tied] + step, len(self.values))]
            rank, tied = _refine(rank, tied, np.where(ahead >= 0, rank[ahead], -1))
            ranks.append(rank)
            step *= 2
        self.rank = ranks[-1]
        order = np.argsort(self.rank)
        left, right = self.places[order[:-1]], self.places[order[1:]]
        common = np.zeros(len(left), np.int64)
        for rank in ranks[-2::-1]:
            step //= 2
            a, b = self.sample[left + common], self.sample[right + common]
            common += np.where((a >= 0) & (b >= 0) & (rank[a] == rank[b]), step, 0)
        common += self._compare(left + common, right + common, np.full(len(left), PERIOD))
        # least[k][i]: the least of common[i : i + 2^k].
        self.least = [common]
        while 2 ** len(self.least) <= len(common):
            half = 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Number of equal values from ``a`` and ``b`` on, up to ``most`` (PERIOD at most)."""
        found, going = np.zeros(len(a), np.int64), np.arange(len(a))
        for step in range(PERIOD):
            going = going[most[going] > step]
            going = going[self.values[a[going] + step] == self.values[b[going] + step]]
            found[going] += 1
        return found

    def query(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length of the longest common stretch that starts at ``a`` and at ``b``, for each pair (a != b)."""
        steps = _STEPS[a % PERIOD, b % PERIOD]
        found = self._compare(a, b, steps)
        far = np.flatnonzero(found == steps)
        i, j = (self.rank[self.sample[x[far] + steps[far]]] for x in (a, b))
        low, high = np.minimum(i, j), np.maximum(i, j)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = level == k
            table = self.least[k]
            found[far[at]] += np.minimum(table[low[at]], table[high[at] - 2**k])
        return found


def _refine(rank: np.ndarray, tied: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tell apart by ``key`` those of the ``tied`` rows that share a rank; returns all ranks and who is still tied.

    A rank is the number of rows before the first with that rank, so the other rows keep theirs.
    """
    order = np.lexsort((key, rank[tied]))
    tied, key = tied[order], key[order]
    old, at = rank[tied], np.arange(len(tied))
    new_old = np.ones(len(tied), bool)
    new_old[1:] = old[1:] != old[:-1]
    new = new_old.copy()
    new[1:] |= key[1:] != key[:-1]
    first_old, first = (np.maximum.accumulate(np.where(x, at, 0)) for x in (new_old, new))
    rank = rank.copy()
    rank[tied] = old + first - first_old
    alone = new & np.append(new[1:], True)
    return rank, tied[~alone]
