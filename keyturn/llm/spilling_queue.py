"""A task-local priority queue that keeps a bounded number of entries in memory and spills the rest to sorted files."""

from __future__ import annotations

import heapq
import pickle
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import chain, islice

from pyarrow.fs import FileSystem

# When a spill would exceed this many run files, the smallest half of the runs are merged into one.
_MAX_RUNS = 16


class _SortedRun:
    """A sorted spill file, read ``page_size`` entries at a time. ``head`` is the smallest of the ``size`` remaining."""

    def __init__(
        self, spill_dir: str, entries: Iterable[tuple], page_size: int
    ) -> None:
        self._files, dir_path = FileSystem.from_uri(spill_dir)
        self._path = f"{dir_path}/{uuid.uuid4().hex}"
        self.size = 0
        entries = iter(entries)
        self._files.create_dir(dir_path)
        with self._files.open_output_stream(self._path) as file:
            while page := list(islice(entries, page_size)):
                pickle.dump(page, file)
                self.size += len(page)
        self._file = self._files.open_input_stream(self._path)
        self._rest = chain.from_iterable(
            pickle.load(self._file) for _ in range(0, self.size, page_size)
        )
        self.head = next(self._rest)

    def __lt__(self, other: _SortedRun) -> bool:
        return self.head < other.head

    def __iter__(self) -> Iterator[tuple]:
        return chain([self.head], self._rest)

    def pop(self) -> tuple:
        smallest, self.head = self.head, next(self._rest, None)
        self.size -= 1
        return smallest

    def remove(self) -> None:
        self._file.close()
        self._files.delete_file(self._path)


class SpillingQueue(AbstractContextManager):
    """A min-priority queue of tuples that spills at ``capacity`` to ``spill_dir``, a path or URI writable by PyArrow.

    Read buffers hold up to another ``capacity`` entries. As a context manager, it deletes its spill files on exit.
    """

    def __init__(self, spill_dir: str, capacity: int) -> None:
        self._folder, self._capacity = spill_dir, capacity
        self._heap: list[tuple] = []
        self._runs: list[_SortedRun] = []

    def __exit__(self, *exc_info: object) -> None:
        while self._runs:
            self._runs.pop().remove()

    def __bool__(self) -> bool:
        return bool(self._heap or self._runs)

    def push(self, entry: tuple) -> None:
        heapq.heappush(self._heap, entry)
        if len(self._heap) >= self._capacity:
            self._spill()

    def peek(self) -> tuple:
        return self._heap[0] if self._least_is_in_memory() else self._runs[0].head

    def pop(self) -> tuple:
        if self._least_is_in_memory():
            return heapq.heappop(self._heap)
        run = heapq.heappop(self._runs)
        smallest = run.pop()
        if run.size:
            heapq.heappush(self._runs, run)
        else:
            run.remove()
        return smallest

    def _least_is_in_memory(self) -> bool:
        return not self._runs or (
            bool(self._heap) and self._heap[0] < self._runs[0].head
        )

    def _spill(self) -> None:
        runs_by_size = sorted(self._runs, key=lambda run: run.size)
        runs_to_merge = (
            runs_by_size[: _MAX_RUNS // 2] if len(runs_by_size) >= _MAX_RUNS else []
        )
        new_run = _SortedRun(
            self._folder,
            heapq.merge(sorted(self._heap), *runs_to_merge),
            max(self._capacity // _MAX_RUNS, 1),
        )
        self._heap, self._runs = [], sorted(
            [new_run, *runs_by_size[len(runs_to_merge) :]]
        )
        for run in runs_to_merge:
            run.remove()
