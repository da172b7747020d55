"""Queries without a SQL statement, checked against plain-Python versions."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeshore.functions import lenient_int
from lakeshore.plans import apps, feeds
from lakeshore.sources import read_table

from tests.conftest import data_dir


def _canonical(value) -> str:
    return json.dumps(value, sort_keys=True)


def _python_elements(bodies, want_list: bool):
    out = Counter()
    for body in bodies:
        try:
            parsed = json.loads(body)
        except ValueError:
            continue
        if want_list:
            items = parsed if isinstance(parsed, list) else []
        else:
            items = parsed.get("results") if isinstance(parsed, dict) else None
            items = items if isinstance(items, list) else []
        for item in items:
            out[_canonical(item)] += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trip_messages_match_python_json(spark, scale):
    tables = data_dir(scale)
    bodies = [r.body for r in read_table(spark, tables, "taxi_pages").select("body").collect()]
    got = Counter(_canonical(json.loads(r.value)) for r in feeds.ingest_taxi_pages(spark, tables).collect())
    assert got == _python_elements(bodies, want_list=True)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bar_messages_match_python_json(spark, scale):
    tables = data_dir(scale)
    bodies = [r.body for r in read_table(spark, tables, "stock_envelopes").select("body").collect()]
    got = Counter(_canonical(json.loads(r.value)) for r in feeds.ingest_stock_bars(spark, tables).collect())
    assert got == _python_elements(bodies, want_list=False)


def test_stats_consumer_keeps_every_update(spark, sf001):
    stored = apps.store_review_stats(spark, sf001)
    batch = apps.review_sentiment_batch(spark, sf001)
    assert stored.count() >= batch.count()
    latest = stored.drop("reviews")
    assert batch.drop("reviews").exceptAll(latest).count() == 0


_NUMBER = re.compile(r"\s*([+-]?)(\d*)(?:\.(\d*))?\s*")


def python_lenient_int(text):
    """Plain-Python statement of the lenient integer rule."""
    if text is None:
        return None
    m = _NUMBER.fullmatch(text)
    if not m or not (m.group(2) or m.group(3)):
        return None
    value = int(m.group(2) or "0")
    value = -value if m.group(1) == "-" else value
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=" \t+-.0123456789ex", max_size=12), min_size=1, max_size=60))
def test_lenient_int_matches_python(spark, texts):
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    got = [r.v for r in df.select(lenient_int("s").alias("v")).collect()]
    assert got == [python_lenient_int(s) for s in texts]
