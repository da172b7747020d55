"""Physical plan checks: no Python in the hot path, pruned scans, bounded
broadcasts, top-k without a full sort."""

from __future__ import annotations

import pytest

from lakeshore.plans import apps, feeds, fleet, flights, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    flights.busiest_airports_from_raw,
    flights.delay_anomalies_running,
    flights.delay_anomalies_all_time,
    flights.flight_cast_failures,
    flights.top_routes,
    apps.review_sentiment_batch,
    apps.most_positive_apps,
    fleet.alert_rule_counts,
    fleet.enrichment_gaps,
    fleet.car_speed_profile,
    fleet.top_alerting_drivers,
    feeds.stock_bars_typed,
    feeds.feed_page_failures,
    quality.join_key_repeats,
    quality.lookup_rejects,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_sensor_scan_reads_only_value(spark, sf001):
    plan = _plan(fleet.car_speed_profile(spark, sf001))
    assert "ReadSchema: struct<value:binary>" in plan


def test_top_k_is_bounded(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(flights.top_routes(spark, sf001))
    assert "TakeOrderedAndProject" in _plan(fleet.top_alerting_drivers(spark, sf001))


def test_calendar_and_dimensions_are_broadcast(spark, sf001):
    from lakeshore.plans.flights import transforms as t
    from lakeshore.sources import read_table

    typed = t.type_flights(read_table(spark, sf001, "flight_feed"))
    assert "BroadcastHashJoin" in _plan(t.date_flights(typed))
    plan = _plan(fleet.alert_rule_counts(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 3


def test_lookups_need_no_join(spark, sf001):
    plan = _plan(apps.clean_apps(spark, sf001))
    assert "Join" not in plan


def test_reconciliation_shuffles_the_feeds_once(spark, sf001):
    from lakeshore.plans.flights import transforms as t
    from lakeshore.sources import read_table

    presence = t.reconcile(
        t.type_flights(read_table(spark, sf001, "flight_feed")),
        t.type_flights(read_table(spark, sf001, "flight_feed_raw")),
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(presence)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning(") == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_matched_and_unmatched_prune_partitions(spark, sf001):
    matched = flights.flights_matched(spark, sf001)
    unmatched = flights.flights_unmatched(spark, sf001)
    assert "PartitionFilters: [isnotnull(source_of_data" in _plan(matched)
    assert "PartitionFilters: [isnotnull(source_of_data" in _plan(unmatched)


def test_running_window_runs_over_daily_aggregate(spark, sf001):
    dated = flights.flights_dated(spark, sf001)
    from lakeshore.operators import running_mean

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(running_mean(dated, ["carrier"], "flight_date", "arr_delay", "avg_till_now"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    window_at = plan.index("Window [")
    below = plan[window_at:]
    assert "HashAggregate(keys=[carrier" in below and "flight_date" in below.split("HashAggregate(keys=[carrier", 1)[1][:200]
