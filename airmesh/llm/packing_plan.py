"""Plans how documents share training sequences, from the number of documents of each length.

The plan follows the linear grouping scheme for bin packing (Fernandez de la Vega and Lueker):

1. lengths above a third of a sequence are large; sorted by length they form groups of equal
   cardinality, and each group counts as its longest member;
2. for these few sizes, configurations (how many of each size share a sequence) are optimised as
   a cutting-stock problem, adding the configuration of best value until none helps;
3. the real documents of each group take the places of their group, longest first;
4. what whole configurations leave over, and all small documents, go longest first to the
   fullest sequence they fit in.

Everything works on counts per length: the size of the problem follows the sequence length and
the number of groups, never the number of documents.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

GROUPS = 320
_LARGE_SHARE = 3


def linear_groups(counts: dict[int, int], groups: int) -> list[list[tuple[int, int]]]:
    """Splits documents, longest first, into groups of equal cardinality: ``(length, n)`` runs."""
    size = -(-sum(counts.values()) // groups)
    out: list[list[tuple[int, int]]] = [[]]
    room = size
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            if not room:
                out.append([])
                room = size
            some = min(n, room)
            out[-1].append((length, some))
            n, room = n - some, room - some
    return out if out[0] else []


def _best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put in one sequence for the highest total value."""
    reach = np.arange(capacity + 1)[None, :] - sizes[:, None]
    fits, reach = reach >= 0, np.maximum(reach, 0)
    best, choices = np.zeros(capacity + 1), []
    for _ in range(capacity // int(sizes.min())):
        gain = np.where(fits, best[reach] + values[:, None], 0.0)
        choice = gain.argmax(0)
        more = gain[choice, np.arange(capacity + 1)]
        if (more <= best + 1e-12).all():
            break
        choices.append(np.where(more > best + 1e-12, choice, -1))
        best = np.maximum(best, more)
    out, left = np.zeros(len(sizes)), capacity
    for choice in reversed(choices):
        if choice[left] >= 0:
            out[choice[left]] += 1
            left -= sizes[choice[left]]
    return out


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations with whole multiplicities that use up almost all of ``demand``."""
    n = len(sizes)
    columns = np.diag((capacity // sizes).astype(float))
    inverse = np.diag(1.0 / np.diag(columns))
    amounts = inverse @ demand
    for _ in range(30 * n):
        values = inverse.sum(0)
        new = _best_configuration(sizes, values, capacity)
        if values @ new <= 1 + 1e-7:
            break
        step = inverse @ new
        ratios = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        moved = ratios[out]
        amounts = np.maximum(amounts - moved * step, 0)
        amounts[out] = moved
        columns[:, out] = new
        pivot = inverse[out] / step[out]
        inverse -= np.outer(step, pivot)
        inverse[out] = pivot
    chosen, left = [], demand.astype(np.int64).copy()
    for k in np.argsort(-amounts):
        column = columns[:, k].astype(np.int64)
        times = min(int(amounts[k] + 1e-6), int((left[column > 0] // column[column > 0]).min()))
        if times > 0:
            chosen.append((column, times))
            left -= times * column
    return chosen


class SequencePlan:
    """Places for documents: run ``i`` puts ``count`` documents of one ``length``, from rank
    ``first`` on, into as many sequences from ``sequence`` on, all at the same ``offset``."""

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = GROUPS):
        self.n_sequences = 0
        self._capacity, self._ranks, self._runs = capacity, defaultdict(int), []
        self._open: dict[int, list[tuple[int, int]]] = defaultdict(list)
        large = {length: n for length, n in counts.items() if length * _LARGE_SHARE > capacity}
        rest = {length: n for length, n in counts.items() if length not in large}
        for length, n in self._place_groups(linear_groups(large, groups)):
            rest[length] = rest.get(length, 0) + n
        for length in sorted(rest, reverse=True):
            self._best_fit(length, rest[length])
        runs = np.array(self._runs, np.int64).reshape(-1, 4)
        runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
        self._keys, self._first = (runs[:, 0] << 44) + runs[:, 1], runs[:, 1]
        self._sequence, self._offset = runs[:, 2], runs[:, 3]

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the documents with these lengths and ranks among their length."""
        run = np.searchsorted(self._keys, (length.astype(np.int64) << 44) + rank, side="right") - 1
        return self._sequence[run] + rank - self._first[run], self._offset[run]

    def _put(self, length: int, n: int, sequence: int, offset: int) -> None:
        self._runs.append((length, self._ranks[length], sequence, offset))
        self._ranks[length] += n

    def _place_groups(self, groups: list[list[tuple[int, int]]]) -> list[tuple[int, int]]:
        """Fills the configurations with the documents of each group; returns what is left."""
        if not groups:
            return []
        sizes = np.array([group[0][0] for group in groups])
        demand = np.array([sum(n for _, n in group) for group in groups])
        waiting = [group[::-1] for group in groups]
        for column, times in configurations(sizes, demand, self._capacity):
            runs = [(self.n_sequences, times, 0)]
            self.n_sequences += times
            for group in np.repeat(np.arange(len(sizes)), column):
                split = []
                for sequence, count, filled in runs:
                    while count:
                        length, n = waiting[group].pop()
                        some = min(n, count)
                        if n > some:
                            waiting[group].append((length, n - some))
                        self._put(length, some, sequence, filled)
                        split.append((sequence, some, filled + length))
                        sequence, count = sequence + some, count - some
                runs = split
            for sequence, count, filled in runs:
                self._open[self._capacity - filled].append((sequence, count))
        return [run for group in waiting for run in group]

    def _best_fit(self, length: int, n: int) -> None:
        """Fills the fullest sequences that have room, then opens new ones."""
        while n:
            room = min((r for r, runs in self._open.items() if r >= length and runs), default=0)
            if room:
                sequence, count = self._open[room].pop()
            else:
                room, each = self._capacity, self._capacity // length
                sequence, count = self.n_sequences, -(-n // each)
                self.n_sequences += count
            each = min(room // length, n)
            full = min(count, n // each)
            for k in range(each):
                self._put(length, full, sequence, self._capacity - room + k * length)
            n -= full * each
            self._open[room - each * length].append((sequence, full))
            if count > full:
                self._open[room].append((sequence + full, count - full))
