"""Runs of consecutive rows of one key that all meet a condition.

A window over a whole key puts a busy key into one task.  Runs are therefore found
within stretches of time first.  Only runs that touch the start or the end of their
stretch can go on beyond it; those few are then joined, key by key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.operators.windows import spread_for_windows


def runs_of_rows(
    rows: DataFrame, key: str, time: str, condition: Column, greatest: Mapping[str, str], stretch: str = "hour"
) -> DataFrame:
    """One row for each longest run of consecutive rows that meet ``condition``.

    ``rows`` has one row for each key and time, neither NULL.  Returns the key,
    ``started_at`` and ``ended_at`` (times of the first and last row), ``moments``
    (rows of the run) and, for each name in ``greatest``, the greatest value of a
    column in the run.  A row whose condition is NULL ends a run.  ``stretch`` is a unit
    of ``date_trunc``: a key's rows in one such unit meet in one task.
    """
    met = F.coalesce(condition, F.lit(False))
    marked = rows.select(key, time, *set(greatest.values()), met.alias("_met"), F.date_trunc(stretch, time).alias("_stretch"))
    in_time = Window.partitionBy(key, "_stretch").orderBy(time)
    whole = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    breaks = F.count_if(~F.col("_met"))
    # Rows share a number from one row that breaks the condition to the next.
    numbered = spread_for_windows(marked, key, "_stretch").select(
        "*", breaks.over(in_time).alias("_run"), breaks.over(whole).alias("_last")
    )
    pieces = numbered.groupBy(key, "_stretch", "_run", "_last").agg(
        F.min(F.when(F.col("_met"), F.col(time))).alias("started_at"),
        F.max(F.when(F.col("_met"), F.col(time))).alias("ended_at"),
        F.count_if("_met").alias("moments"),
        *(F.max(F.when(F.col("_met"), F.col(column))).alias(name) for name, column in greatest.items()),
    )
    figures = ["started_at", "ended_at", "moments", *greatest]
    at_border = (F.col("_run") == 0) | (F.col("_run") == F.col("_last"))
    inner = pieces.where(~at_border & (F.col("moments") > 0)).select(key, *figures)
    # Run 0 has no breaking row before it; what stands before is the last run of the stretch before.
    in_order = Window.partitionBy(key).orderBy("_stretch", "_run")
    goes_on = (F.col("_run") == 0) & (F.lag("moments").over(in_order) > 0)
    joined = (
        spread_for_windows(pieces.where(at_border), key)
        .withColumn("_new", ~F.coalesce(goes_on, F.lit(False)))
        .withColumn("_joined", F.count_if("_new").over(in_order))
        .groupBy(key, "_joined")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("moments").alias("moments"),
            *(F.max(name).alias(name) for name in greatest),
        )
    )
    return inner.unionByName(joined.where("moments > 0").select(key, *figures))
