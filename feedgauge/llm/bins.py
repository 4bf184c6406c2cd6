"""Bin packing for one batch of pieces: best-fit decreasing, refined by local search.

Pieces of equal length are interchangeable, so a bin is just a list of lengths.
"""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import combinations

Bin = list[int]
Bundle = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each piece, longest first, to the fullest bin that can hold it."""
    bins: list[Bin] = []
    bins_by_load = _SizeIndex()
    for length in sorted(lengths, reverse=True):
        if load := bins_by_load.largest(capacity - length):
            bin_idx = bins_by_load.peek(load)
            bins_by_load.remove(load, bin_idx)
        else:
            bin_idx = len(bins)
            bins.append([])
        bins[bin_idx].append(length)
        bins_by_load.add(load + length, bin_idx)
    return bins


def refine_bins(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange pieces between underfull bins until no exchange helps, and drop empty bins.

    An exchange moves one or two pieces, or swaps them for one or two shorter ones, always adding
    load to the fuller bin. This increases the sum of squared loads, so the search terminates, and
    free space accumulates in the least-loaded bins until they are empty.
    """
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins and _run_exchange_pass(
        [b for b in bins if sum(b) < capacity], capacity
    ):
        bins = [b for b in bins if b]
    return bins


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, from the bins after it. Return whether any piece moved."""
    bins.sort(key=sum, reverse=True)
    candidates = _SizeIndex()

    def update_candidates(bin_idx: int, operation) -> None:
        for bundle in _candidate_bundles(bins[bin_idx]):
            operation(sum(bundle), (bin_idx, bundle))

    for bin_idx in range(len(bins)):
        update_candidates(bin_idx, candidates.add)
    moved = False
    for bin_idx, target in enumerate(bins):
        update_candidates(bin_idx, candidates.remove)
        while target and (slack := capacity - sum(target)):
            swaps = (
                (candidates.largest(sum(b) + slack) - sum(b), b)
                for b in [(), *_candidate_bundles(target)]
            )
            gain, outgoing = max(swaps, key=lambda swap: (swap[0], len(swap[1])))
            if gain <= 0:
                break
            source_idx, incoming = candidates.peek(sum(outgoing) + gain)
            if sum(target) + gain <= sum(bins[source_idx]):
                # The sort order is stale: the target bin has lost pieces since sorting.
                break
            update_candidates(source_idx, candidates.remove)
            _move_bundle(incoming, bins[source_idx], target)
            _move_bundle(outgoing, target, bins[source_idx])
            update_candidates(source_idx, candidates.add)
            moved = True
    return moved


def _candidate_bundles(pieces: Bin) -> list[Bundle]:
    counts = Counter(pieces)
    equal_pairs = [(length, length) for length, count in counts.items() if count > 1]
    return [
        *((length,) for length in counts),
        *combinations(sorted(counts), 2),
        *equal_pairs,
    ]


def _move_bundle(bundle: Bundle, source: Bin, target: Bin) -> None:
    for length in bundle:
        source.remove(length)
        target.append(length)


class _SizeIndex:
    """Index of items by size, with an integer bitset tracking which sizes are present."""

    def __init__(self):
        self._things: dict[int, dict] = defaultdict(dict)
        self._sizes = 1

    def add(self, size: int, item: Hashable) -> None:
        self._things[size][item] = None
        self._sizes |= 1 << size

    def remove(self, size: int, item: Hashable) -> None:
        del self._things[size][item]
        if not self._things[size]:
            self._sizes ^= 1 << size

    def largest(self, limit: int) -> int:
        """Return the largest indexed size that is at most `limit`, or 0 if there is none."""
        return (self._sizes & ((2 << limit) - 1)).bit_length() - 1

    def peek(self, size: int) -> Hashable:
        """Return the most recently added item of the given size, without removing it."""
        item, _ = self._things[size].popitem()
        self._things[size][item] = None
        return item
