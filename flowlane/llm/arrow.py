"""Run a function over the texts of a table in Arrow slices of bounded size."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

TextFunction = Callable[[pa.Array], list]


_shared_with: set[str] = set()
_kept: dict[str, object] = {}


def kept_in_worker(owner: str, make: Callable[[], object]) -> object:
    """What ``make`` returns, kept for later tasks of the same ``owner`` in this worker."""
    if owner not in _kept:
        _kept[owner] = make()
    return _kept[owner]


def map_batches(df: DataFrame, run: Callable, schema: StructType | str,
                owners: tuple[str, ...] = ()) -> DataFrame:
    """``df.mapInArrow``, with this package sent along to executors that lack it.

    Workers serve one task after another; what they keep for others than ``owners`` is
    dropped first, so that its memory is free.
    """
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shared_with:
        package = Path(__file__).parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip",
                                      package.parent, package.name)
        context.addPyFile(archive)
        _shared_with.add(context.applicationId)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for owner in _kept.keys() - set(owners):
            del _kept[owner]
        yield from run(batches)

    return df.mapInArrow(task, schema)


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` so that no slice of several rows holds over ``SLICE_BYTES`` of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    start, before = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start, before = stop, int(ends[stop - 1])


def add_text_columns(df: DataFrame, text: str, schema: str,
                     make: Callable[[], TextFunction], owners: tuple[str, ...] = ()) -> DataFrame:
    """Add the columns of ``schema``, computed from the column ``text``.

    ``make()`` runs once per task and returns a function from an array of texts to one
    array per new column. Columns of ``df`` that bear a new column's name are replaced;
    all others pass through.
    """
    added = StructType.fromDDL(schema)
    keep = df.drop(*(name for name in added.names if name.lower() != text.lower()))
    kept = [i for i, name in enumerate(keep.columns)
            if name.lower() not in {n.lower() for n in added.names}]
    target = StructType([keep.schema[i] for i in kept] + added.fields)
    at = [c.lower() for c in keep.columns].index(text.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part in text_slices(batch, batch.schema.names[at]):
                columns = [part.column(i) for i in kept] + function(part.column(at))
                yield pa.RecordBatch.from_arrays(columns, target.names)

    return map_batches(keep, run, target, owners)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets at which each begins.

    Null texts are empty. The last offset is the length of the bytes.
    """
    raw = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]
