"""Saved API feeds: taxi trip pages and daily stock-bar envelopes split into
one record per element, published, landed and typed."""

from lakeshore.plans.feeds.jobs import (
    distinct_stock_bars,
    distinct_taxi_trips,
    feed_page_failures,
    ingest_stock_bars,
    ingest_taxi_pages,
    land_taxi_trips,
    publish_stock_bars_typed,
    stock_bars_typed,
    stock_price_trends,
    taxi_demand_by_hour,
    taxi_pages_to_trips,
    taxi_partitions_read_back,
)

__all__ = [
    "distinct_stock_bars",
    "distinct_taxi_trips",
    "feed_page_failures",
    "ingest_stock_bars",
    "ingest_taxi_pages",
    "land_taxi_trips",
    "publish_stock_bars_typed",
    "stock_bars_typed",
    "stock_price_trends",
    "taxi_demand_by_hour",
    "taxi_pages_to_trips",
    "taxi_partitions_read_back",
]
