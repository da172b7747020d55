"""Car model catalogue streams.

The dealer drops header CSV files into a folder.  One query streams new files
to the car models topic, one JSON message per row; another lands the topic in
Parquet.  Both are append-only and stateless; their checkpoints record which
files and messages are done, so restarts neither skip nor repeat rows.  Keep
each checkpoint outside the source folder and outside the landed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from lakeshore.functions import decode_json, encode_json
from lakeshore.sources import Topic, stream_csv, stream_to_parquet

#: Columns of the dealer's model file, all read as text.
MODEL_FILE_SCHEMA = StructType(
    [StructField("model_id", StringType()), StructField("car_brand", StringType()), StructField("car_model", StringType())]
)

#: Landed column names, in the order of the file's columns.
LANDED_COLUMNS = {"model_id": "modelId", "car_brand": "carBrand", "car_model": "carModel"}


def publish_model_files(
    spark: SparkSession,
    csv_dir: str,
    topic: Topic,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    null_text: str = "",
) -> StreamingQuery:
    """Stream the model files to ``topic``; NULL fields are left out of each
    message and text is kept as read (leading spaces, case, line breaks).
    Cells that equal ``null_text`` are NULL."""
    rows = stream_csv(spark, csv_dir, MODEL_FILE_SCHEMA, max_files_per_trigger, multi_line=True, null_text=null_text)
    return topic.publish_stream(encode_json(rows), checkpoint, "append", processing_time=processing_time)


def land_models(
    spark: SparkSession, topic: Topic, sink: str, checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Decode model messages and append them to Parquet with camel-case names."""
    decoded = topic.read_stream(spark).select(decode_json("value", MODEL_FILE_SCHEMA).alias("m")).select("m.*")
    renamed = decoded.withColumnsRenamed(LANDED_COLUMNS)
    return stream_to_parquet(renamed, sink, checkpoint, processing_time=processing_time)


def read_landed_models(spark: SparkSession, sink: str) -> DataFrame:
    """The landed car models table."""
    return spark.read.parquet(sink).select(*LANDED_COLUMNS.values())
