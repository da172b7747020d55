"""Writers: Parquet tables, streaming file sinks and the console."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet dataset at ``path`` and return it read back.

    Reading the written table back cuts the lineage: later stages start from
    the stored files instead of recomputing every upstream step, and the
    stored statistics let the optimizer size joins on the real data.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        # Replace the whole table, so a partition absent from this run does
        # not survive from an earlier one.
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*[f"`{c}`" for c in df.columns])


def stream_to_parquet(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once.

    The file sink records committed files in ``<path>/_spark_metadata``, and
    the checkpoint records offsets, so a restarted query neither loses nor
    repeats rows.  Keep ``checkpoint`` outside ``path`` and outside the source.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def stream_to_console(
    stream: DataFrame, mode: str = "append", truncate: bool = False, processing_time: str | None = None
) -> StreamingQuery:
    """Print each micro-batch; for watching a stream by hand.

    Without ``processing_time`` the query prints what is there and stops.
    """
    writer = stream.writeStream.format("console").outputMode(mode).option("truncate", truncate)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def preview(df: DataFrame, n: int = 20, truncate: bool = True) -> None:
    """Print the schema and the first ``n`` rows."""
    df.printSchema()
    df.show(n, truncate=truncate)
