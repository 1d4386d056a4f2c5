"""Context-tree weighting over bytes.

The next byte is predicted bit by bit.  For each of the last ``DEPTH`` bytes or
fewer as context, a Krichevsky-Trofimov estimate tells how often the bit was one
after the same context and the same first bits; the estimates of all depths are
mixed with the weights that context-tree weighting gives them (Willems,
Shtarkov and Tjalkens, 1995), computed once over the whole training text.

A tree is stored as its byte sequences: sorted numbers made of a context and the
byte after it, with running counts, from which every node's counts are read.  What
follows contexts that end in different bytes only meets at the shortest contexts,
so a large tree can be grown in parts: each from all sequences with the same last
``TOP_DEPTH`` bytes of context, and the top, of bounded size, from their sums.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 5
TOP_DEPTH = 2
ALL, PARTS, TOP = range(DEPTH, -1, -1), range(DEPTH, TOP_DEPTH - 1, -1), range(TOP_DEPTH - 1, -1, -1)
#: What stands before and after every text.
BEFORE, AFTER = b"\n" * DEPTH, b"\x00"

_EMPTY = np.uint64(2**64 - 1)
_SLICE = 1 << 17


def sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each byte of the texts (and each text's end) with its context; where each text starts."""
    data = np.frombuffer(b"".join(part for text in texts for part in (BEFORE, text, AFTER)), np.uint8).astype(np.uint64)
    rolled = np.zeros(len(data) - DEPTH, np.uint64)
    for offset in range(DEPTH + 1):
        rolled = (rolled << np.uint64(8)) | data[offset : offset + len(rolled)]
    lengths = np.array([len(text) + 1 for text in texts])
    starts = np.cumsum(lengths + DEPTH) - lengths - DEPTH
    keep = np.ones(len(rolled), bool)
    for offset in range(DEPTH):
        keep[starts[1:] - DEPTH + offset] = False
    return rolled[keep], np.cumsum(lengths) - lengths


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after moving x, which is positive, up by six."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) - shift


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _mask(depth: int, bits: int = 8) -> np.uint64:
    return np.uint64((1 << (8 * depth + bits)) - 1)


@dataclass
class ContextTree:
    """Some depths of a tree, deepest first.

    Sorted sequences and running counts by depth; node numbers and log weights by
    depth and bit; node numbers and log probabilities of the last depth by bit.
    """

    depths: range
    keys: dict[int, np.ndarray]
    totals: dict[int, np.ndarray]
    nodes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]
    last: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, keys: np.ndarray, counts: np.ndarray, depths: range = ALL, deeper: list | None = None) -> ContextTree:
        """A tree from distinct sequences and their counts; ``deeper`` is the ``last`` of the depths below these."""
        tree = cls(depths, {}, {}, {}, [])
        for depth in depths:
            own, where = np.unique(keys & _mask(depth), return_inverse=True)
            tree.keys[depth] = own
            tree.totals[depth] = np.concatenate([[0.0], np.cumsum(np.bincount(where, counts, len(own)))])
        for bit in range(8):
            below_ids, below = deeper[bit] if deeper else (None, None)
            for depth in depths:
                ids = np.unique(tree.keys[depth] >> np.uint64(8 - bit))
                ones = tree._count(depth, bit + 1, (ids << np.uint64(1)) | np.uint64(1))
                estimate = _log_estimate(tree._count(depth, bit, ids) - ones, ones)
                if below is None:
                    weighted = estimate
                else:
                    split = np.bincount(np.searchsorted(ids, below_ids & _mask(depth, bit)), below, len(ids))
                    weighted = np.logaddexp(estimate, split) - np.log(2)
                    tree.nodes[depth, bit] = ids, np.clip(estimate - split, -40, 40).astype(np.float32)
                below_ids, below = ids, weighted
            tree.last.append((below_ids, below))
        return tree

    def _count(self, depth: int, bits: int, ids: np.ndarray) -> np.ndarray:
        """How often the context and first bits in each node number were seen."""
        keys, totals, shift = self.keys[depth], self.totals[depth], np.uint64(8 - bits)
        return totals[np.searchsorted(keys, (ids + np.uint64(1)) << shift)] - totals[np.searchsorted(keys, ids << shift)]

    def mixtures(self, keys: np.ndarray, deeper: np.ndarray | None = None) -> np.ndarray:
        """Probability of each bit of the last byte of each sequence, going on from that of the depths below.

        A context that was never seen has no node; the mixture starts at the
        longest that was, and is NaN before.
        """
        mixtures = np.full((8, len(keys)), np.nan) if deeper is None else deeper.copy()
        if not len(self.keys[self.depths[0]]):
            return mixtures
        totals = {depth: self._count(depth, 0, (keys & _mask(depth)) >> np.uint64(8)) for depth in self.depths}
        for bit, mixed in enumerate(mixtures):
            for depth in self.depths:
                ids, total = (keys & _mask(depth)) >> np.uint64(8 - bit), totals[depth]
                ones = self._count(depth, bit + 1, (keys & _mask(depth)) >> np.uint64(7 - bit))
                estimate = (ones + 0.5) / (total + 1)
                if (depth, bit) in self.nodes:
                    numbers, weights = self.nodes[depth, bit]
                    weight = np.exp(weights[np.minimum(np.searchsorted(numbers, ids), len(numbers) - 1)].astype(np.float64))
                    estimate = np.where(np.isnan(mixed), estimate, (weight * estimate + mixed) / (weight + 1))
                mixed[:] = np.where(total > 0, estimate, mixed)
                totals[depth] = ones
        return mixtures

    def log10(self, keys: np.ndarray, part: ContextTree | None = None) -> np.ndarray:
        """Log10 probability of the last byte of each sequence after its context; ``part`` has the depths below."""
        result = np.zeros(len(keys))
        for start in range(0, len(keys), _SLICE):
            some = keys[start : start + _SLICE]
            mixed = self.mixtures(some, part.mixtures(some) if part else None)
            result[start : start + _SLICE] = np.log10(np.where(np.isnan(mixed), 0.5, mixed)).sum(axis=0)
        return result


class Scorer:
    """Code lengths of whole texts by a hash table of sequences."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        """``values`` are the log10 probabilities of the distinct sequences ``keys``."""
        self.bits = max(10, int(len(keys)).bit_length() + 1)
        self.keys = np.full(1 << self.bits, _EMPTY)
        self.values = np.zeros(1 << self.bits)
        left, step = np.arange(len(keys)), 0
        while len(left):
            slots = self._slots(keys[left], step)
            free = self.keys[slots] == _EMPTY
            self.keys[slots[free]] = keys[left[free]]
            placed = self.keys[slots] == keys[left]
            self.values[slots[placed]] = values[left[placed]]
            left, step = left[~placed], step + 1

    def _slots(self, keys: np.ndarray, step: int) -> np.ndarray:
        hashed = (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)
        return (hashed.astype(np.int64) + step) & ((1 << self.bits) - 1)

    def log10(self, texts: list[bytes]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Log10 probability of each text and its end without the sequences not in the table; those, with their counts."""
        if not texts:
            return np.zeros(0), []
        keys, starts = sequences(texts)
        slots = self._slots(keys, 0)
        found, values = self.keys[slots], self.values[slots]
        left = np.flatnonzero(found != keys)
        others, step = [left[found[left] == _EMPTY]], 1
        left = left[found[left] != _EMPTY]
        while len(left):
            slots = self._slots(keys[left], step)
            found = self.keys[slots]
            same = found == keys[left]
            values[left[same]] = self.values[slots[same]]
            others.append(left[found == _EMPTY])
            left, step = left[~same & (found != _EMPTY)], step + 1
        missing = np.sort(np.concatenate(others))
        values[missing] = 0
        by_text = np.split(keys[missing], np.searchsorted(missing, starts[1:]))
        return np.add.reduceat(values, starts), [np.unique(some, return_counts=True) for some in by_text]
