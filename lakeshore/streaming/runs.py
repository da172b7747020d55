"""Running streaming queries to completion.

Jobs start their queries with ``trigger(availableNow=True)``: the query
processes everything available when it starts, in as many micro-batches as its
source limits allow, then stops.  Run again with the same checkpoint it picks
up only what arrived since, which is how a scheduled job resumes after a stop
or a lost executor.  For a live service pass ``processing_time`` instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeshore.session import cluster_parallelism


def drain(*queries: StreamingQuery) -> None:
    """Wait for bounded queries to finish and surface any failure."""
    for query in queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def start_stateful(spark: SparkSession, start: Callable[[], StreamingQuery], state_partitions: int | None = None) -> StreamingQuery:
    """Start a stateful query with ``state_partitions`` state-store partitions.

    A stateful query fixes its partition count from ``spark.sql.shuffle.partitions``
    when it first starts and keeps it in its checkpoint for life.  Every
    micro-batch touches every state partition, so the count should follow the
    cluster's parallelism rather than a batch-oriented default.  The setting
    is applied only while the query starts; the session keeps its own value.
    Without ``state_partitions``, the context's default parallelism is used.
    """
    key = "spark.sql.shuffle.partitions"
    wanted = state_partitions or cluster_parallelism(spark)
    previous = spark.conf.get(key)
    spark.conf.set(key, str(wanted))
    try:
        return start()
    finally:
        spark.conf.set(key, previous)
