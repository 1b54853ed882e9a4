"""Row-wise text operators as Arrow maps that keep a table's own columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm.words import slices
from starlens.session import run_folder


def without(frame: DataFrame, names: list[str]) -> DataFrame:
    """The frame without columns of these names in any case, so that new ones can take their place."""
    taken = {name.lower() for name in names}
    return frame.select(*(F.col(f"`{c}`") for c in frame.columns if c.lower() not in taken))


def keep_columns(docs: DataFrame, names: list[str], operate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `operate` makes of the documents, with just their own columns.

    `names` are columns that it adds; documents may have columns of these names, which then pass untouched.
    """
    taken = {name.lower() for name in names}
    aside = {c: f"_own_{k}" for k, c in enumerate(docs.columns) if c.lower() in taken}
    found = operate(docs.withColumnsRenamed(aside))
    return found.select(*(F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns))


def add_columns(frame: DataFrame, fields: str, compute: Callable[..., list[pa.Array]], text: str = "text", whole: bool = False, size: int = 1 << 20) -> DataFrame:
    """The frame's columns, then those that `compute` derives from whole texts.

    `compute` gets texts of about `size` bytes at a time (a longer text alone) and
    returns one array for each of `fields`; if `whole`, it gets all columns. A column of the frame that has the
    name of a new one is replaced.
    """
    added = T.StructType.fromDDL(fields)
    kept = without(frame, added.names)
    names = [*kept.columns, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, size):
            yield pa.RecordBatch.from_arrays([*part.columns, *compute(part if whole else part.column(text))], names)

    return kept.mapInArrow(run, T.StructType(kept.schema.fields + added.fields))


def gather(frame: DataFrame, fields: str, collect: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], text: str = "text") -> DataFrame:
    """Rows that `collect` makes of each partition, which it reads in slices of a few megabytes of text."""
    return frame.mapInArrow(lambda batches: collect(slices(batches, text)), fields)


def stored(frame: DataFrame, job: str) -> DataFrame:
    """The frame's rows written to a new folder of the shared root, so that later stages don't make them again."""
    folder = run_folder(frame.sparkSession, job)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
