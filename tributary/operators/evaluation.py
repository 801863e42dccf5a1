"""How expensive per-row work is evaluated: once per row, and on all cores.

Catalyst pushes a filter below the projections it reads from by inlining
their expressions.  For a cheap expression that is what we want; for a JSON
parse it means the parse runs again inside the filter, once for every
reference.  Columns added by :func:`evaluate_once` come out of a one-row
generator, and Catalyst does not push filters on generated columns below the
generator, so their expressions run exactly once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` added, each expression evaluated once per row."""
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy work when the scan gives fewer tasks.

    A small input stored as a single row group is read by one or two tasks;
    a round-robin repartition then lets every core parse or mask.  Inputs
    with at least as many partitions as cores (any large table) are left
    alone, so at scale this adds no shuffle.  Only call it on plans of scans,
    filters and projections, where counting partitions runs no job.  A stream is
    spread by the files or records that each batch takes, and stays as it is.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
