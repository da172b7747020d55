"""Feeds that arrive in deliveries, and delay summaries that are kept by day."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

from lakeshore.plans.flights import jobs
from lakeshore.plans.flights import transforms as t
from lakeshore.plans.flights.arrivals import add_delivery, arrivals_table, status_changes

FLIGHT = "day_of_month int, day_of_week int, carrier string, origin_airport_id int, dest_airport_id int, dep_delay int, arr_delay int"


def _files(root):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{root}/versions/**/*.parquet", recursive=True)}


def test_each_delivery_leaves_the_statuses_of_a_full_run(spark, tmp_path):
    rng = random.Random(6)

    def feed(days):
        rows = [(rng.choice(days), rng.choice([1, 2, None]), rng.choice(["AA", None, ""]), 1, 2, rng.choice([None, 0, 5]), 1) for _ in range(60)]
        return spark.createDataFrame(rows, FLIGHT).cache()

    # The second delivery brings flights of one feed again, and flights that the other had before.
    deliveries = [(feed([1, 2]), feed([1, 9])), (feed([1]), feed([2, None])), (feed([30]), feed([30]))]
    table = arrivals_table(str(tmp_path), deliveries[0][0].schema)
    for number, (flights, raw) in enumerate(deliveries, 1):
        before = _files(tmp_path)
        add_delivery(table, flights, raw, number)
        after = _files(tmp_path)
        assert before.items() <= after.items()
        changes = [tuple(r) for r in status_changes(spark, table).collect()]
        latest = {flight: status for *flight, _, status in sorted(changes, key=lambda r: r[-2]) for flight in [tuple(flight)]}
        so_far = [{tuple(r) for d in deliveries[:number] for r in d[side].collect()} for side in (0, 1)]
        assert latest == {
            f: "matched" if f in so_far[0] & so_far[1] else "flights" if f in so_far[0] else "flights_raw" for f in so_far[0] | so_far[1]
        }
    # The last delivery holds one day; buckets of other days were not written again.
    written = {os.path.basename(os.path.dirname(path)) for path in after.keys() - before.keys()}
    assert 0 < len(written) <= 3
    # Processing any delivery again changes nothing.
    for number in (3, 1, 2):
        add_delivery(table, *deliveries[number - 1], number)
        assert sorted(map(str, changes)) == sorted(str(tuple(r)) for r in status_changes(spark, table).collect())


def test_an_empty_delivery(spark, tmp_path):
    nothing = spark.createDataFrame([], FLIGHT)
    table = arrivals_table(str(tmp_path), nothing.schema)
    add_delivery(table, nothing, nothing, 1)
    assert status_changes(spark, table).count() == 0


def test_percentiles_of_merged_days(spark, tmp_path):
    """Both values stay within half a percent of their place, for small and large groups."""
    rng = random.Random(2)
    days = [dt.date(2020, 1, 30) + dt.timedelta(days=i) for i in range(20)]
    rows = [(c, rng.choice(days), rng.choice([None, int(rng.gauss(0, 40)), int(rng.expovariate(0.01))])) for c, n in (("AA", 60_000), (None, 300), ("B", 1)) for _ in range(n)]
    dated = spark.createDataFrame(rows + [("C", days[0], None)], "carrier string, flight_date date, arr_delay int").cache()
    path = f"{tmp_path}/summaries"
    jobs.store_delay_summaries(dated.where("flight_date < '2020-02-10'"), path)
    before = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{path}/flight_date=*/*.parquet")}
    jobs.store_delay_summaries(dated.where("flight_date >= '2020-02-10'"), path)
    assert before.items() <= {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{path}/flight_date=*/*.parquet")}.items()
    found = {(r.carrier, r.period): r for r in t.delay_percentiles(spark.read.parquet(path)).collect()}
    groups = {}
    for carrier, day, delay in rows:
        if delay is not None:
            for period in ("2020", f"{day:%Y-%m}"):
                groups.setdefault((carrier, period), []).append(delay)
    assert found.keys() == groups.keys()
    for key, delays in groups.items():
        row = found[key]
        assert row.flights == len(delays)
        for share, value in ((0.5, row.median_delay), (0.99, row.p99_delay)):
            assert value in delays
            assert sum(d < value for d in delays) <= (share + 0.005) * len(delays)
            assert sum(d <= value for d in delays) >= (share - 0.005) * len(delays)


def test_monthly_flights_add_up(spark, sf001):
    rows = jobs.carrier_delay_percentiles(spark, sf001).collect()
    for carrier in {r.carrier for r in rows}:
        months = sum(r.flights for r in rows if r.carrier == carrier and r.period != "2020")
        assert months == sum(r.flights for r in rows if r.carrier == carrier and r.period == "2020")
