"""Tables over time: joins to the version in force, daily balances, and unbroken runs in time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def join_version_at(events: DataFrame, versions: DataFrame, event_key: str, key: str, time: str, order: list[str],
                    fields: list[str], slice_ms: int = HOUR_MS) -> DataFrame:
    """``events`` with ``version``: the last row of ``versions`` with their key, up to their time.

    Both sides have ``time`` in milliseconds; versions of the same millisecond count.  The last version is
    the one with the largest ``order`` columns, nulls first.  ``version`` is a struct of ``order`` and
    ``fields``, and null without a key, a time or an earlier version.

    Time is cut into slices, and each slice of a key is a group of its own, so a key with very many events
    spreads over tasks.  What was in force before a slice enters it as one row.
    """
    timed = F.col(event_key).isNotNull() & F.col(time).isNotNull()
    part = F.floor(F.col("_at") / slice_ms)
    state = F.struct(*order, *fields)
    asked = (events.where(timed).select(F.col(event_key).alias("_key"), F.col(time).alias("_at"), F.struct("*").alias("_event"))
             .withColumn("_slice", part))
    known = (versions.where(F.col(key).isNotNull() & F.col(time).isNotNull())
             .select(F.col(key).alias("_key"), F.col(time).alias("_at"), state.alias("_state")).withColumn("_slice", part))
    none = F.lit(None).cast(known.schema["_state"].dataType)
    ends = known.groupBy("_key", "_slice").agg(F.max("_state").alias("_state"))
    earlier = Window.partitionBy("_key").orderBy("_slice").rangeBetween(Window.unboundedPreceding, -1)
    carried = (asked.select("_key", "_slice").distinct().withColumn("_state", none).unionByName(ends)
               .withColumn("_state", F.max("_state").over(earlier)).where(F.col("_state").isNotNull())
               .withColumn("_at", F.col("_slice") * slice_ms))
    until = Window.partitionBy("_key", "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (asked.withColumn("_state", none).unionByName(known, True).unionByName(carried, True)
             .withColumn("version", F.max("_state").over(until)).where(F.col("_event").isNotNull())
             .select("_event.*", "version"))
    return found.unionByName(events.where(~timed).withColumn("version", none))


def daily_balance(changes: DataFrame, key: str, time: str, quantity: str) -> DataFrame:
    """Rows that a table holds at the end of each UTC day with a change, and how many came and went since the last.

    ``changes`` are typed row changes with ``op``, ``lsn`` and ``offset``; ``time`` is in milliseconds.  Each key
    adds only the differences between the days on which it changed, so no day's table is ever built.
    """
    day = F.to_date(F.timestamp_millis(time))
    last = F.max(F.struct("lsn", "offset", "op", F.col(quantity).alias("quantity")))
    per_day = changes.where(F.col(time).isNotNull()).groupBy(key, day.alias("day")).agg(last.alias("last"))
    by_day = Window.partitionBy(key).orderBy("day")
    # A change delivered again on a later day does not overtake the ones since.
    states = per_day.withColumn("last", F.max("last").over(by_day)).withColumn("before", F.lag("last").over(by_day))

    def held(state: str, value: Column) -> Column:
        return F.when(F.col(f"{state}.op") != "d", value).otherwise(0)

    def change(value: str) -> Column:
        return held("last", F.expr(value.format("last"))) - F.coalesce(held("before", F.expr(value.format("before"))), F.lit(0))

    moved = states.select("day", change("1").alias("rows"), change("coalesce({}.quantity, 0)").alias("quantity"),
                          change("cast({}.quantity is not null as int)").alias("counted"))
    days = moved.groupBy("day").agg(F.count_if(F.col("rows") > 0).alias("added"), F.count_if(F.col("rows") < 0).alias("removed"),
                                    *(F.sum(c).alias(c) for c in ("rows", "quantity", "counted")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row for each day
    total = {c: F.sum(c).over(so_far) for c in ("rows", "quantity", "counted")}
    return days.select("day", total["rows"].alias("orders"), F.when(total["counted"] > 0, total["quantity"]).alias("quantity"),
                       "added", "removed")


def merge_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Neighbouring runs of equal ``bad`` within ``keys`` as one: started_at, last_at and samples."""
    order = Window.partitionBy(*keys).orderBy("started_at")
    changed = F.when(F.lag("bad").over(order) == F.col("bad"), 0).otherwise(1)
    return (runs.withColumn("_changed", changed).withColumn("_run", F.sum("_changed").over(order))
            .groupBy(*keys, "_run", "bad")
            .agg(F.min("started_at").alias("started_at"), F.max("last_at").alias("last_at"), F.sum("samples").alias("samples"))
            .drop("_run"))


def bad_runs(points: DataFrame, series: str, time: str, bad: Column, slice_seconds: int = 86_400) -> DataFrame:
    """Longest unbroken runs of bad points: ``series``, started_at, last_bad_at, samples, recovered_at.

    Points of a series that share a time count as one, bad if any is.  ``recovered_at`` is the next good
    point, null if none follows.  Runs are found in slices of time first and joined at their edges, so a
    long series is never sorted in one task.
    """
    single = (points.groupBy(F.col(series).alias("_series"), F.col(time).alias("started_at")).agg(F.max(bad).alias("bad"))
              .select("_series", F.floor(F.unix_seconds("started_at") / slice_seconds).alias("_slice"), "started_at", F.col("started_at").alias("last_at"), F.lit(1).cast("long").alias("samples"), "bad"))
    joined = merge_runs(merge_runs(single, ["_series", "_slice"]).drop("_slice"), ["_series"])
    following = F.lead("started_at").over(Window.partitionBy("_series").orderBy("started_at"))
    return (joined.withColumn("recovered_at", following).where("bad")
            .select(F.col("_series").alias(series), "started_at", F.col("last_at").alias("last_bad_at"), "samples", "recovered_at"))
