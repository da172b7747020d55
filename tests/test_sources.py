"""Readers, writers, the lake and folder topics."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeshore.functions import decode_json, encode_json
from lakeshore.plans.feeds import jobs as feed_jobs
from lakeshore.sources import Lake, Topic, overwrite_parquet, scan_csv, stream_csv, stream_to_parquet
from lakeshore.streaming import drain


def test_partition_values_survive_read_back(spark, tmp_path):
    rows = [("1", "a", None, None, None, None), ("02", "b", None, None, None, None), (None, "c", None, None, None, None), ("", "d", None, None, None, None)]
    schema = "vendorid string, lpep_pickup_datetime string, lpep_dropoff_datetime string, store_and_fwd_flag string, ratecodeid string, pickup_longitude string"
    path = str(tmp_path / "trips")
    trips = spark.createDataFrame(rows, schema).withColumn("vendor", F.col("vendorid"))
    overwrite_parquet(trips, path, partition_by=["vendor"])
    back = feed_jobs.read_landed_trips(spark, path)
    assert back.columns[0] == "vendorid"
    assert {r.lpep_pickup_datetime: r.vendorid for r in back.collect()} == {"a": "1", "b": "02", "c": None, "d": ""}


def test_json_decode_rules(spark):
    # Made-up payloads: bad text, a mistyped field, a number read as text, another key case.
    texts = ["oops", '{"a":"x","b":"k"}', '{"a":1,"b":159.0}', '{"A":1}']
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    for any_as_text, number in ((True, "159.0"), (False, None)):
        decoded = df.select(decode_json("v", "a int, b string", any_as_text).alias("p")).select("p.a", "p.b")
        assert [tuple(r) for r in decoded.collect()] == [(None, None), (None, "k"), (1, number), (None, None)]


def test_json_encode_omits_nulls_and_keeps_milliseconds(spark):
    df = spark.createDataFrame([(1, None)], "a int, b string").withColumn(
        "ts", F.lit("2024-05-06 10:11:12.345678").cast("timestamp")
    )
    assert encode_json(df).first().value == '{"a":1,"ts":"2024-05-06T10:11:12.345Z"}'


def test_lake_rerun_overwrites(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    lake.write(spark.range(5), "stg", "t")
    first = lake.read(spark, "stg", "t")
    again = lake.write(spark.range(3), "stg", "t")
    assert first.count() == 5
    assert again.count() == 3 and lake.read(spark, "stg", "t").count() == 3


def test_folder_topic_round_trip_and_partitions(spark, tmp_path):
    topic = Topic.folder(str(tmp_path / "topic"), partitions=3)
    topic.publish(spark.range(10).coalesce(1).select(F.col("id").cast("string").alias("value")))
    values = topic.read_values(spark)
    assert sorted(int(r.value) for r in values.collect()) == list(range(10))
    files = [f for f in (tmp_path / "topic").rglob("*.parquet")]
    assert len(files) == 3


def test_csv_stream_skips_headers_and_keeps_text(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up dealer file with padded and upper-case text.
    (folder / "a.csv").write_text('model_id,car_brand,car_model\n 1,Kia,"RIO, 5d"\n2,,X\n')
    schema = "model_id string, car_brand string, car_model string"
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    drain(stream_to_parquet(stream_csv(spark, str(folder), schema), sink, ck))
    rows = sorted(tuple(r) for r in spark.read.parquet(sink).collect())
    assert rows == [(" 1", "Kia", "RIO, 5d"), ("2", None, "X")]
    assert sorted(tuple(r) for r in scan_csv(spark, str(folder)).collect()) == rows


def test_spread_only_thin_scans(spark):
    from lakeshore.sources import spread_thin_scan

    thin = spark.range(100).coalesce(1)
    spread = spread_thin_scan(thin, parallelism=8)
    assert spread.rdd.getNumPartitions() == 8 and spread.count() == 100
    wide = spark.range(100).repartition(8)
    assert spread_thin_scan(wide, parallelism=8) is wide
