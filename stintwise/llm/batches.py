"""Small helpers for the Arrow batches and NumPy arrays inside a task."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def release_memory() -> None:
    """Hand freed memory back to the system. An idle worker would otherwise keep its peak."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def releasing_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Make a generator function ``release_memory`` when it is done."""

    @wraps(task)
    def tidy(*arguments: object) -> Iterator:
        yield from task(*arguments)
        release_memory()

    return tidy


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit`` plus one element."""
    starts = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    bounds = [*np.flatnonzero(run_starts(starts)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(bounds))


def iter_text_batches(columns: Iterable[pa.Array], limit: int) -> Iterator[list[str]]:
    """The texts of a stream of Arrow arrays, about ``limit`` bytes at a time. Null is empty."""
    for column in columns:
        texts = column.fill_null("")
        for stretch in slice_by_size(pc.binary_length(texts).to_numpy(), limit):
            yield texts[stretch].to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of a stream of batches."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def run_starts(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first index and the length of each run, given where runs start."""
    bounds = np.concatenate([starts, [True]]).nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def ranges(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(first, first + length)`` for each pair, laid end to end."""
    shifts = (firsts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable, covered: int = 1
) -> np.ndarray:
    """Widen values that each stand for ``covered`` places to ``width``, doubling at each step."""
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit hash of each ordered pair of unsigned 64-bit values."""
    value = left * np.uint64(0x9E3779B97F4A7C15)
    value ^= value >> np.uint64(29)
    value += right
    return value
