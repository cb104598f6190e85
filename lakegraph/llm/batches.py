"""Shared helpers of the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def is_held_out(doc_id: str = "doc_id"):
    """Documents kept apart from every fit: a fixed quarter by checksum of the id; a null id is never held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of so many rows at most, so that what is made from them takes little memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run``, after which the process hands the memory of its Arrow batches back to the system.

    Spark keeps Python processes for later tasks; what they hold unused adds to the memory of these.
    """
    @wraps(run)
    def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return released


def add_columns(df: DataFrame, schema: str, make: Callable[[], Callable[[str | None], tuple]],
                text: str = "text") -> DataFrame:
    """df with further columns computed from its text column, one tuple a row.

    ``make`` runs once in each task and returns the function for the rows, so models are set up
    once. Texts are read one at a time; columns of df with the new names are replaced.
    """
    new = StructType.fromDDL(schema)
    kept = df.drop(*new.names)
    out_schema = StructType(kept.schema.fields + new.fields)
    at, names = kept.columns.index(text), [*kept.columns, *new.names]

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, row = to_arrow_schema(new), make()
        for batch in in_slices(batches):
            made = list(zip(*[row(x.as_py()) for x in batch.column(at)])) or [()] * len(new)
            columns = [pa.array(c, f.type) for c, f in zip(made, arrow)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names)

    return kept.mapInArrow(run, out_schema)


def task_totals(df: DataFrame, schema: str, make: Callable[[], tuple[Callable[..., None], Callable[[], dict]]],
                limit: int = 500_000, read: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """Counts over a table by key, summed within each task first: (key columns, ``n`` counts).

    ``make`` returns a function that takes each row's values and one that hands over and clears the
    counts so far as {key tuple: count}; they are handed over whenever ``limit`` keys have gathered.
    ``read`` unpacks the rows where those of df are packed.
    """
    out_schema = StructType.fromDDL(schema + ", n long")
    names = out_schema.names[:-1]

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(out_schema)
        take, hand_over = make()

        def flush():
            counts = hand_over()
            columns = [*zip(*counts)] or [()] * len(names)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip([*columns, list(counts.values())], arrow)], schema=arrow)

        for batch in read(batches):
            for row in zip(*batch.columns):
                if take(*[x.as_py() for x in row]) > limit:
                    yield flush()
        yield flush()

    return df.mapInArrow(run, out_schema).groupBy(*names).agg(F.sum("n").alias("n"))


def to_planes(values: np.ndarray) -> bytes:
    """Bytes of numbers by place value: the high ones, mostly equal, then compress to almost nothing."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_planes(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]


def squeezed(data: bytes) -> bytes:
    """Zstandard form of data, after its length: texts take two thirds of what an exchange's own compression leaves."""
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def unsqueezed(data: bytes) -> bytes:
    return pa.decompress(pa.py_buffer(data)[4:], int.from_bytes(data[:4], "little"), "zstd", asbytes=True)
