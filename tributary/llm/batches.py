"""Arrow batches in and out of tasks, kept small whatever the length of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_TEXT_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = MAX_TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes``; one longer row stays whole."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_columns(df: DataFrame, schema: str, make: Callable[[], Callable[..., list]],
                max_bytes: int = MAX_TEXT_BYTES) -> DataFrame:
    """Run a Python function over the columns of ``df``, batch after batch, inside each task.

    ``make`` runs once per task and returns the function, so models and caches are set up once.
    The function gets one Arrow array per input column and returns the output columns as lists
    or arrays of equal length, which need not be the length of the input.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in slices(batches, max_bytes):
            columns = apply(*batch.columns)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, fields, strict=True)], schema=fields)

    return df.mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int = 1) -> Iterator[list[np.ndarray]]:
    """The columns of sorted batches, cut only where one of the first ``keys`` columns changes."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            columns = [np.concatenate([h, c]) for h, c in zip(held, columns, strict=True)]
        changes = np.zeros(len(columns[0]) - 1, bool)
        for key in columns[:keys]:
            changes |= key[1:] != key[:-1]
        # The last group may go on in the next batch.
        ready = int(np.flatnonzero(changes)[-1]) + 1 if changes.any() else 0
        held = [c[ready:] for c in columns]
        if ready:
            yield [c[:ready] for c in columns]
    if held is not None:
        yield held


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Where the groups of equal keys begin in sorted columns, and the number of rows at the end."""
    changes = np.ones(len(keys[0]), bool)
    if len(changes):
        changes[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.append(np.flatnonzero(changes), len(changes))
