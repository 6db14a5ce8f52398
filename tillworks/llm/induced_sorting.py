"""External-memory suffix array and LCP (longest common prefix) construction for one shard.

Uses induced sorting, following eSAIS (Bingmann, Fischer and Osipov, 2013). A suffix is *L-type* if it
is greater than the next one and *S-type* otherwise. An *LMS* (leftmost S-type) suffix, or "valley", is
an S-type suffix that follows an L-type one. Once the LMS suffixes are sorted, an ascending scan places
all L-type suffixes and a descending scan all S-type ones, because placing the suffix at position i
induces the order of its predecessor at i - 1. The LMS suffixes themselves are sorted by naming the LMS
substrings and recursively sorting the reduced text of names.

A scan pops suffix tuples from a disk-backed priority queue and pushes their predecessors. Each tuple
carries a value: a substring name or, in the last two scans, the LCP length with the previous suffix in
scan order. Texts and completed lists are stored in memory-mapped files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np

from tillworks.llm.arrays import run_start_mask
from tillworks.llm.spill import DiskPriorityQueue, blocks, spill_to_disk

_RANK_BITS = 31
_BYTE_SYMBOLS = 257
# A tuple is two packed words: (bucket, rank) and (position, value). Sorting a run needs three times that memory.
_BYTES_PER_TUPLE = 48


class _PlacedSuffixes(NamedTuple):
    """A batch of suffixes in scan order. A bucket is twice the symbol's rank in that order, plus one for seeds."""

    buckets: np.ndarray
    positions: np.ndarray
    values: np.ndarray
    # Indices of the suffixes whose predecessors this scan induces, and the buckets of those predecessors.
    inducing: np.ndarray
    targets: np.ndarray


# Maps a batch of placed suffixes to their final values and the values to propagate to the induced suffixes.
_ValuePropagator = Callable[[_PlacedSuffixes], tuple[np.ndarray, np.ndarray]]
_Seeds = Iterable[tuple[np.ndarray, np.ndarray]]


def iter_sorted_suffixes(
    parts: Iterable[np.ndarray], max_lcp: int, memory_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (suffix positions, LCP lengths) for the concatenated bytes, in descending suffix order.

    The empty suffix comes last. Each LCP length is relative to the previous suffix and capped at `max_lcp`.
    """
    capacity = max(memory_bytes // _BYTES_PER_TUPLE, 1)
    padded = spill_to_disk(
        chain((part.astype(np.uint16) + 1 for part in parts), [np.zeros(max_lcp + 1)]),
        np.uint16,
    )
    text = _Text(padded[:-max_lcp], _BYTE_SYMBOLS, capacity)
    if len(text.symbols) >> _RANK_BITS:
        raise ValueError("a shard must be smaller than 2 GiB")
    prefixes = np.lib.stride_tricks.sliding_window_view(padded, max_lcp)
    lms_positions = text.sorted_valleys()

    def iter_seeds() -> _Seeds:
        yield lms_positions[:1], np.zeros(1, np.int64)
        for _, block in blocks(
            lms_positions, max(memory_bytes // (8 * max_lcp), 1), overlap=1
        ):
            block_prefixes = prefixes[block]
            yield block[1:], _common_prefix_lengths(
                block_prefixes[:-1], block_prefixes[1:]
            )

    for placed in text.induce(
        iter_seeds(), lambda: _LcpTracker(prefixes), values_look_back=True
    ):
        yield placed.positions, placed.values


class _Text(NamedTuple):
    """A text of symbols below `alphabet`, ending in a unique 0 sentinel. `capacity` is the in-memory tuple limit."""

    symbols: np.ndarray
    alphabet: int
    capacity: int

    @property
    def block(self) -> int:
        """Batch size in tuples. A tuple needs several times more memory during processing than in a queue."""
        return max(self.capacity // 4, 1)

    def sorted_valleys(self) -> np.ndarray:
        lms_positions = spill_to_disk(self._valleys(), np.int32)
        if len(lms_positions) == 1:
            return lms_positions
        named_lms = spill_to_disk(self._named_valleys(lms_positions), np.int32).reshape(
            -1, 2
        )
        if all(
            np.diff(block[:, 1]).all()
            for _, block in blocks(named_lms, self.block, overlap=1)
        ):
            return named_lms[::-1, 0]

        position_queue = DiskPriorityQueue(2, self.capacity, self.block)
        for _, block in blocks(named_lms, self.block):
            position_queue.push(block.astype(np.int64))
        names = spill_to_disk((head[:, 1] for head in position_queue.drain()), np.int32)
        if len(names) <= self.capacity:
            return lms_positions[_sort_suffixes_in_memory(names)]
        reduced = _Text(names, len(self.symbols) + 1, self.capacity)
        sorted_batches = reduced.induce(
            reduced._plain(reduced.sorted_valleys()), lambda: _propagate_unchanged
        )
        return spill_to_disk(
            (lms_positions[placed.positions] for placed in sorted_batches), np.int32
        )[::-1]

    def induce(
        self,
        seeds: _Seeds,
        propagator_factory: Callable[[], _ValuePropagator],
        values_look_back: bool = False,
    ) -> Iterator[_PlacedSuffixes]:
        """Induce all suffixes in descending order from LMS seeds in ascending order."""

        def iter_l_type_suffixes() -> Iterator[np.ndarray]:
            for placed in self._scan(seeds, propagator_factory(), descending=False):
                # The sentinel suffix is a seed that neither scan induces, so emit it with the L-type suffixes.
                keep_mask = (placed.buckets & 1 == 0) | (placed.buckets == 1)
                yield np.column_stack(
                    [placed.positions[keep_mask], placed.values[keep_mask]]
                )
            yield np.zeros(2)

        l_type_descending = spill_to_disk(iter_l_type_suffixes(), np.int32).reshape(
            -1, 2
        )[::-1]
        # Values defined relative to the previous suffix shift by one position when the order is reversed.
        descending_seeds = (
            (block[1:, 0], block[:-1, 1] if values_look_back else block[1:, 1])
            for _, block in blocks(l_type_descending, self.block, overlap=1)
        )
        return self._scan(descending_seeds, propagator_factory(), descending=True)

    def _scan(
        self, seeds: _Seeds, propagator: _ValuePropagator, descending: bool
    ) -> Iterator[_PlacedSuffixes]:
        def get_buckets(positions: np.ndarray) -> np.ndarray:
            symbols = self.symbols.take(positions).astype(np.int64)
            return 2 * (self.alphabet - 1 - symbols if descending else symbols)

        def pack_tuples(
            buckets: np.ndarray,
            ranks: np.ndarray,
            positions: np.ndarray,
            values: np.ndarray,
        ) -> np.ndarray:
            return np.column_stack(
                [
                    buckets << _RANK_BITS | ranks,
                    positions.astype(np.int64) << _RANK_BITS | values,
                ]
            )

        queue = DiskPriorityQueue(
            2,
            self.capacity,
            min(self.block, 16384 if self.alphabet <= _BYTE_SYMBOLS else 2048),
        )
        rank = 0
        for positions, values in seeds:
            queue.push(
                pack_tuples(
                    get_buckets(positions) + 1,
                    rank + np.arange(len(positions)),
                    positions,
                    values,
                )
            )
            rank += len(positions)

        rank = 0
        while len(head := queue.head()):
            buckets, positions = head[:, 0] >> _RANK_BITS, head[:, 1] >> _RANK_BITS
            predecessor_buckets = get_buckets(positions - 1)
            induces = (predecessor_buckets >= buckets) & (positions > 0)
            # The order is final only up to the first tuple that a newly induced tuple would precede.
            count = np.count_nonzero(
                buckets
                <= np.minimum.accumulate(
                    np.where(induces, predecessor_buckets, 2 * self.alphabet)
                )
            )
            inducing = np.flatnonzero(induces[:count])
            values = head[:count, 1] & (1 << _RANK_BITS) - 1
            placed = _PlacedSuffixes(
                buckets[:count],
                positions[:count],
                values,
                inducing,
                predecessor_buckets[inducing],
            )
            final_values, induced_values = propagator(placed)
            queue.pop(count)
            queue.push(
                pack_tuples(
                    placed.targets,
                    rank + inducing,
                    positions[inducing] - 1,
                    induced_values,
                )
            )
            rank += count
            yield placed._replace(values=final_values)

    def _plain(self, positions: np.ndarray) -> _Seeds:
        return (
            (block, np.zeros_like(block)) for _, block in blocks(positions, self.block)
        )

    def _valleys(self) -> Iterator[np.ndarray]:
        """Yield LMS positions in text order: the starts of equal-symbol runs smaller than both adjacent runs."""
        run_starts = np.zeros(1, np.int64)
        for start, block in blocks(self.symbols, self.block, overlap=1):
            run_starts = np.concatenate(
                [run_starts[-2:], start + 1 + np.flatnonzero(block[1:] != block[:-1])]
            )
            run_symbols = self.symbols[run_starts]
            yield run_starts[1:-1][
                (run_symbols[:-2] > run_symbols[1:-1])
                & (run_symbols[1:-1] < run_symbols[2:])
            ]
        yield np.array([len(self.symbols) - 1])

    def _named_valleys(self, lms_positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (LMS position, name) pairs in descending name order. Equal LMS substrings get the same name."""
        for placed in self.induce(self._plain(lms_positions), _SubstringNamer):
            is_lms = (placed.buckets & 1 == 0) & (placed.positions > 0)
            is_lms[placed.inducing] = False
            yield np.column_stack(
                [
                    placed.positions[is_lms],
                    len(self.symbols) + 1 - placed.values[is_lms],
                ]
            )
        yield np.array([len(self.symbols) - 1, 0])


def _sort_suffixes_in_memory(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. This is the base case once the reduced text fits in memory."""
    ranks, prefix_length = symbols.astype(np.int32), 1
    while True:
        rank_pairs = ranks.astype(np.int64) << _RANK_BITS
        rank_pairs[:-prefix_length] |= ranks[prefix_length:]
        order = np.argsort(rank_pairs)
        is_new = run_start_mask(rank_pairs[order])
        if is_new.all():
            return order
        ranks[order] = np.cumsum(is_new, dtype=np.int32)
        prefix_length *= 2


def _propagate_unchanged(placed: _PlacedSuffixes) -> tuple[np.ndarray, np.ndarray]:
    return placed.values, placed.values[placed.inducing]


class _SubstringNamer:
    """Assigns integer names from 1. Substrings share a name if their first symbols and remainder names match."""

    def __init__(self):
        self._last, self._name = None, 0

    def __call__(self, placed: _PlacedSuffixes) -> tuple[np.ndarray, np.ndarray]:
        is_new = run_start_mask(placed.buckets, placed.values)
        is_new[0] = (placed.buckets[0], placed.values[0]) != self._last
        names = self._name + np.cumsum(is_new)
        self._last, self._name = (placed.buckets[-1], placed.values[-1]), names[-1]
        return names, names[placed.inducing]


class _LcpTracker:
    """Induces the LCP of adjacent suffixes in a bucket as one plus the minimum LCP between their inducing suffixes.

    Only the first suffix of each bucket needs a direct text comparison (Fischer, 2011).
    """

    def __init__(self, prefixes: np.ndarray):
        self._prefixes = prefixes
        self._limit = prefixes.shape[1]
        self._least_since_fed = np.zeros(2 * _BYTE_SYMBOLS, np.int32)
        self._last_bucket = self._last_position = -1

    def __call__(self, placed: _PlacedSuffixes) -> tuple[np.ndarray, np.ndarray]:
        lcps = np.append(placed.values, self._limit).astype(np.int32)
        bucket_starts = np.flatnonzero(
            np.diff(placed.buckets, prepend=self._last_bucket)
        )
        prev_positions = np.where(
            bucket_starts > 0, placed.positions[bucket_starts - 1], self._last_position
        )
        boundary_lcps = _common_prefix_lengths(
            self._prefixes[prev_positions],
            self._prefixes[placed.positions[bucket_starts]],
        )
        lcps[bucket_starts] = np.where(prev_positions < 0, 0, boundary_lcps)
        self._last_bucket, self._last_position = (
            placed.buckets[-1],
            placed.positions[-1],
        )

        order = np.argsort(placed.targets.astype(np.int16), kind="stable")
        sources = placed.inducing[order]
        targets = placed.targets[order]
        is_first = run_start_mask(targets)
        is_last = np.roll(is_first, -1)
        range_min = np.roll(np.minimum.reduceat(lcps, sources + 1), 1)
        range_min[is_first] = np.minimum(
            self._least_since_fed[targets[is_first]],
            np.minimum.accumulate(lcps)[sources[is_first]],
        )
        reverse_cummin = np.minimum.accumulate(lcps[::-1])[::-1]
        np.minimum(self._least_since_fed, reverse_cummin[0], out=self._least_since_fed)
        self._least_since_fed[targets[is_last]] = reverse_cummin[sources[is_last] + 1]

        induced_lcps = np.empty_like(range_min)
        induced_lcps[order] = np.minimum(range_min + 1, self._limit)
        return lcps[:-1], induced_lcps


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of corresponding rows in `left` and `right`."""
    mismatches = left != right
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        (first_mismatch > 0) | mismatches[:, 0], first_mismatch, mismatches.shape[1]
    )
