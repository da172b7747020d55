"""Running and whole-group averages that survive skewed groups.

A window partitioned by a skewed key (one carrier with a third of all rows)
sends that whole key to one task.  Both averages here aggregate first to one
row per (key, order value), run any window over that, and join the result back
to the detail rows on the key with NULL equal to NULL.  The averages are
broadcast when a count finds few of them, so that detail rows stay where they
are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.operators.joins import broadcast_if_small
from lakeshore.session import cluster_parallelism

#: Averages up to this many rows (about 50 bytes each) are broadcast.
MEAN_BROADCAST_ROWS = 500_000
#: Partitions for windows over many rows, for each task the cluster runs at once.
PARTITIONS_PER_SLOT = 16


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> list:
    return [left[k].eqNullSafe(right[k]) for k in keys]


def running_mean(df: DataFrame, by: list[str], order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: mean of non-NULL ``value`` over rows of the same ``by``
    group whose ``order`` is on or before this row's (a RANGE frame, so rows
    sharing an order value share one result)."""
    daily = df.groupBy(*by, order).agg(F.sum(value).alias("_sum"), F.count(value).alias("_n"))
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select(
        *by,
        order,
        F.try_divide(F.sum("_sum").over(w).cast("double"), F.sum("_n").over(w)).alias(name),
    )
    r = broadcast_if_small(running, MEAN_BROADCAST_ROWS).alias("_r")
    d = df.alias("_d")
    cond = _null_safe_on(d, r, by) + [d[order] == r[order]]
    return d.join(r, cond, "inner").select(*[d[c] for c in df.columns], r[name])


def whole_group_mean(df: DataFrame, by: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: mean of non-NULL ``value`` over the whole ``by`` group."""
    means = broadcast_if_small(df.groupBy(*by).agg(F.avg(value).alias(name)), MEAN_BROADCAST_ROWS).alias("_m")
    d = df.alias("_d")
    return d.join(means, _null_safe_on(d, means, by), "inner").select(*[d[c] for c in df.columns], means[name])


def spread_for_windows(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal ``rows`` by ``keys``, which windows and groups partition by next, into many small partitions.

    Adaptive execution joins shuffle partitions up to a size on disk.  Short rows pack so
    well there that sorting and numbering them takes a hundred times that size in memory.
    A given number of partitions is left as it is.
    """
    spark = rows.sparkSession
    number = max(int(spark.conf.get("spark.sql.shuffle.partitions")), PARTITIONS_PER_SLOT * cluster_parallelism(spark))
    return rows.repartition(number, *keys)
