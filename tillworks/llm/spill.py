"""Disk-backed arrays and priority queues for data that does not fit in a task's memory.

Data spills to anonymous temporary files in the executor's local scratch space, as in a Spark sort.
The files are private to the task and deleted when it ends; a retried task creates new ones.
"""

from __future__ import annotations

import os
import tempfile
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np

_MEMORY_RUNS = 16
_SAMPLES_PER_RUN = 32


class SpillFile:
    """A flat array that is written to disk in chunks and then memory-mapped."""

    def __init__(self, dtype: type):
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        self._file = tempfile.TemporaryFile(
            dir=spill_dir if os.path.isdir(spill_dir) else None
        )
        self._dtype = np.dtype(dtype)

    def __len__(self) -> int:
        return self._file.tell() // self._dtype.itemsize

    def append(self, chunk: np.ndarray) -> None:
        self._file.write(np.ascontiguousarray(chunk, self._dtype).ravel().data)

    def mapped(self) -> np.ndarray:
        """Finish writing and return a writable memory-mapped array. The file persists for the array's lifetime."""
        with self._file as file:
            file.flush()
            return (
                np.asarray(np.memmap(file, self._dtype, "r+"))
                if len(self)
                else np.empty(0, self._dtype)
            )


def spill_to_disk(chunks: Iterable[np.ndarray], dtype: type) -> np.ndarray:
    """Concatenate the chunks into one flat, disk-backed array."""
    file = SpillFile(dtype)
    for chunk in chunks:
        file.append(chunk)
    return file.mapped()


def blocks(
    values: np.ndarray, size: int, overlap: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(offset, block)` for consecutive blocks of an array, each including `overlap` elements of the next."""
    for start in range(0, len(values) - overlap, size):
        yield start, values[start : start + size + overlap]


class DiskPriorityQueue:
    """A min-priority queue of integer tuples, keyed on the first field, with bulk push and pop.

    About `capacity` tuples are held in memory, and the rest spill to sorted runs on disk. Roughly the
    smallest `head_size` tuples are kept merged in a head buffer.
    """

    def __init__(self, width: int, capacity: int, head_size: int):
        self._width = width
        self._capacity = capacity
        self._head_size = min(head_size, capacity)
        self._head = np.empty((0, width), np.int64)
        self._head_bound = -1
        self._unsorted: list[np.ndarray] = []
        self._in_memory: list[np.ndarray] = []
        self._on_disk: list[np.ndarray] = []
        self._held = 0

    def push(self, tuples: np.ndarray) -> None:
        belongs_in_head = tuples[:, 0] <= self._head_bound
        if belongs_in_head.any():
            self._head = _merge_sorted(
                [self._head, tuples.compress(belongs_in_head, axis=0)]
            )
            tuples = tuples.compress(~belongs_in_head, axis=0)
        self._unsorted.append(tuples)
        self._held += len(tuples)
        if self._held > self._capacity:
            run = spill_to_disk(
                [_merge_sorted(self._in_memory + self._unsorted)], np.int64
            )
            self._on_disk.append(run.reshape(-1, self._width))
            self._unsorted, self._in_memory, self._held = [], [], 0

    def head(self) -> np.ndarray:
        """Peek at a sorted batch of the smallest tuples. The batch is empty only if the queue is empty."""
        if not len(self._head):
            self._refill()
        return self._head

    def pop(self, count: int) -> None:
        """Remove the first `count` tuples from the head buffer."""
        self._head = self._head[count:]

    def drain(self) -> Iterator[np.ndarray]:
        while len(head := self.head()):
            self.pop(len(head))
            yield head

    def _refill(self) -> None:
        if self._unsorted:
            self._in_memory.append(_merge_sorted(self._unsorted))
            self._unsorted = []
        if len(self._in_memory) > _MEMORY_RUNS:
            self._in_memory.sort(key=len, reverse=True)
            self._in_memory[_MEMORY_RUNS // 2 :] = [
                _merge_sorted(self._in_memory[_MEMORY_RUNS // 2 :])
            ]

        stride = -(-self._head_size // _SAMPLES_PER_RUN)
        runs = [self._head, *self._in_memory, *self._on_disk]
        samples = np.sort(
            np.concatenate(
                [run[stride - 1 :: stride, 0][:_SAMPLES_PER_RUN] for run in runs]
            )
        )
        bound = (
            samples[_SAMPLES_PER_RUN - 1]
            if len(samples) >= _SAMPLES_PER_RUN
            else np.iinfo(np.int64).max
        )
        head_chunks = [self._head]
        for store in (self._in_memory, self._on_disk):
            split_indices = [bisect_right(run[:, 0], bound) for run in store]
            head_chunks += [run[:split] for run, split in zip(store, split_indices)]
            store[:] = [
                run[split:]
                for run, split in zip(store, split_indices)
                if split < len(run)
            ]
        self._head = _merge_sorted(head_chunks)
        self._head_bound = self._head[-1, 0] if len(self._head) else -1
        self._held = sum(map(len, self._in_memory))


def _merge_sorted(chunks: list[np.ndarray]) -> np.ndarray:
    tuples = np.concatenate(chunks)
    return tuples.take(np.argsort(tuples[:, 0], kind="stable"), axis=0)
