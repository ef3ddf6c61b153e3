"""Whole texts as byte buffers inside Arrow batches.

Operators that must read text in Python run over slices of a few megabytes:
one buffer holds the texts of many rows, each followed by a line feed, so that
numpy works on all of them at once and memory follows the slice (or the
longest single text), never the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quire.session import ship_package

SLICE_BYTES = 2 << 20

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Texts:
    """Texts of consecutive rows: row ``i`` is ``data[starts[i]:starts[i + 1] - 1]``.

    The byte between two rows is a line feed.  ``known`` is false where the
    text is null; such a row is empty in ``data``.
    """

    data: bytes
    starts: np.ndarray
    known: np.ndarray

    def __len__(self) -> int:
        return len(self.known)

    def row(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.starts[i + 1] - 1]

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The row that each byte position belongs to."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def written_spans(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        """For each row its byte ranges (ascending, none over two rows) as ``start:end``
        in code points of the row, comma-joined."""
        found: list[list[str]] = [[] for _ in range(len(self))]
        row, at, before = -1, 0, 0
        for own, s, e in zip(self.row_of(starts).tolist(), starts.tolist(), ends.tolist()):
            if own != row:
                row, at, before = own, int(self.starts[own]), 0
            first = before + len(self.data[at:s].decode())
            at, before = e, first + len(self.data[s:e].decode())
            found[row].append(f"{first}:{before}")
        return [",".join(spans) for spans in found]

    @classmethod
    def of(cls, values: list[str | None]) -> Texts:
        rows = [b"" if v is None else v.encode() for v in values]
        starts = np.zeros(len(rows) + 1, dtype=np.int64)
        np.cumsum([len(r) + 1 for r in rows], out=starts[1:])
        return cls(
            b"\n".join([*rows, b""]), starts, np.array([v is not None for v in values], bool)
        )


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Byte strings that stand one after another in ``data``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def text_slices(
    batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch where its texts reach ``limit`` bytes (one row at least)."""
    column = batch.column(batch.schema.get_field_index(text))
    sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    first = 0
    while first < batch.num_rows:
        last, total = first, 0
        while last < batch.num_rows and (last == first or total + sizes[last] <= limit):
            total += sizes[last]
            last += 1
        part = batch.slice(first, last - first)
        yield part, Texts.of(column.slice(first, last - first).to_pylist())
        first = last


def with_text_results(
    rows: DataFrame,
    prepare: Callable[[], Callable[..., dict[str, object]]],
    results: StructType,
    text: str = "text",
    keep: list[str] | None = None,
    earlier: list[str] | None = None,
) -> DataFrame:
    """``rows`` (or its columns ``keep``) with columns computed from the whole texts.

    ``prepare`` runs once per task and returns the function that maps a slice of
    texts to one value per row and result column.  A column of ``rows`` that has
    the name of a result (in any case) gives way to the result.  With ``earlier``, the
    function also gets these columns of ``rows``.
    """
    ship_package(rows.sparkSession)
    names = results.fieldNames()
    taken = {n.lower() for n in names}
    kept = [c for c in (rows.columns if keep is None else keep) if c.lower() not in taken]
    source = rows.select(*dict.fromkeys([*kept, text, *(earlier or [])]))
    schema = StructType([*source.select(*kept).schema.fields, *results.fields])
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
             "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(),
             "array<bigint>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
             "array<double>": pa.list_(pa.float64()), "array<string>": pa.list_(pa.string())}
    types = [kinds[f.dataType.simpleString()] for f in results.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = prepare()
        for batch in batches:
            for part, texts in text_slices(batch, text):
                found = measure(texts, part.select(earlier)) if earlier else measure(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(part.schema.get_field_index(c)) for c in kept]
                    + [pa.array(found[n], type=t) for n, t in zip(names, types)],
                    names=[*kept, *names],
                )

    return source.mapInArrow(run, schema)


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, equal for equal bytes wherever they stand and in any task.

    Different long ranges can be made to share a hash; see ``classes_of_ranges``.

    A polynomial in an odd base modulo 2**64: the difference of two prefix sums,
    moved back to position 0 by the inverse power, then mixed.
    """
    if len(_powers[0]) <= len(data):
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(len(data), SLICE_BYTES) + 2, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0][: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers[1][starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def classes_of_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first member of each class of equal byte ranges, and each range's class.

    The bytes themselves are compared.  The ranges are in order and don't overlap.
    """
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8).view(bool)
    classes = np.asarray(binary_array(data[inside], ends - starts).dictionary_encode().indices)
    first = np.zeros(int(classes.max(initial=-1)) + 1, np.int64)
    first[classes[::-1]] = np.arange(len(classes))[::-1]
    return first, classes


def ranks(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Rank of each pair of numbers from 0 on among the different pairs."""
    return np.unique(high.astype(np.int64) * (int(low.max(initial=0)) + 1) + low, return_inverse=True)[1]


def runs(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(wanted, prepend=False, append=False))
    return edges[::2], edges[1::2]


def runs_in_rows(wanted: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``runs``, but no run goes on past the start of a row in ``bounds``."""
    begins = np.ones(len(wanted) + 1, bool)
    begins[1:-1] = ~wanted[:-1]
    begins[bounds] = True
    stops = np.ones(len(wanted), bool)
    stops[:-1] = ~wanted[1:]
    stops |= begins[1:] & wanted
    return np.flatnonzero(begins[:-1] & wanted), np.flatnonzero(stops & wanted) + 1


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of one member of each distinct value, and each value's class number."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    classes = np.empty(len(values), np.int64)
    classes[order] = np.cumsum(new) - 1
    return order[new], classes


def gather(lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` of every i, in order."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class UnitTable:
    """Results for distinct byte strings, each worked out when it is first met.

    ``compute`` maps a list of new byte strings to their results as bytes.  Two
    generations of at most ``limit`` entries bound the memory; a forgotten
    result is simply computed again.
    """

    def __init__(self, compute: Callable[[list[bytes]], list[bytes]], limit: int = 150_000):
        self.compute, self.limit = compute, limit
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def results(self, units: list[bytes]) -> list[bytes]:
        if len(self.young) > self.limit:
            self.old, self.young = self.young, {}
        young, old = self.young, self.old
        found = list(map(young.get, units))
        missing = []
        for i in [i for i, r in enumerate(found) if r is None]:
            found[i] = old.get(units[i])
            if found[i] is None:
                missing.append(i)
            else:
                young[units[i]] = found[i]  # still in use
        for i, r in zip(missing, self.compute([units[i] for i in missing])):
            found[i] = young[units[i]] = r
        return found

    def of_ranges(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray, kind: type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Results of all ranges of ``data`` in a row as an array of ``kind``, and
        how many values each range has."""
        if not len(starts):
            return np.zeros(0, kind), np.zeros(0, np.int64)
        first, classes = classes_of_ranges(np.frombuffer(data, np.uint8), starts, ends)
        results = self.results(
            [data[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist())]
        )
        values = np.frombuffer(b"".join(results), kind)
        sizes = np.array([len(r) for r in results], np.int64) // np.dtype(kind).itemsize
        offsets = np.cumsum(sizes) - sizes
        lengths = sizes[classes]
        return values[gather(lengths, offsets[classes])], lengths


def sums_by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i; 0 where that is empty."""
    totals = np.concatenate([[0], np.cumsum(values)])
    return totals[bounds[1:]] - totals[bounds[:-1]]
