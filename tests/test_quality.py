"""Quality reports: plain SQL and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import apps, quality
from lakeshore.plans.sql import plain_sql
from lakeshore.sources import read_table

from tests.conftest import data_dir
from tests.sql_check import assert_same_rows

PKG = "lakeshore.plans.quality"


@pytest.mark.parametrize("job,sql", [(quality.lookup_rejects, "rejected_labels"), (quality.join_key_repeats, "repeated_keys")])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_plain_sql(spark, job, sql, scale):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), plain_sql(PKG, sql), tables)


def test_rejects_account_for_dropped_rows(spark, odd):
    rejects = {r.source: r.total for r in quality.lookup_rejects(spark, odd).groupBy("source").agg(F.sum("dropped").alias("total")).collect()}
    raw_apps = read_table(spark, odd, "app_catalog").count()
    raw_reviews = read_table(spark, odd, "app_reviews").count()
    assert raw_apps - rejects.get("apps", 0) == apps.clean_apps(spark, odd).count()
    assert raw_reviews - rejects.get("reviews", 0) == apps.clean_reviews(spark, odd).count()


def test_repeated_keys_counts(spark):
    from lakeshore.plans.quality.jobs import repeated_keys

    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, "b"), (None, "c"), (None, "c")], "k int, v string")
    got = sorted(tuple(r) for r in repeated_keys(df, "k", "d").collect())
    assert got == [("d", "1", 3, 2)]
