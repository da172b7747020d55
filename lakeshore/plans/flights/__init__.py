"""Flights: type two raw feeds, reconcile them, date the flights, rank
airports and flag delay outliers."""

from lakeshore.plans.flights.jobs import (
    busiest_airports_from_raw,
    carrier_delay_averages,
    carrier_delay_percentiles,
    delay_anomalies_all_time,
    delay_anomalies_running,
    explain_unmatched_flights,
    flight_cast_failures,
    flights_batch_run,
    flights_dated,
    flights_matched,
    flights_unmatched,
    ingest_airports,
    ingest_flights,
    predict_arrival_delay,
    reconcile_flight_feeds,
    top_departure_airports,
    top_routes,
    unmatched_by_carrier,
    unmatched_by_source,
)

__all__ = [
    "busiest_airports_from_raw",
    "carrier_delay_averages",
    "carrier_delay_percentiles",
    "delay_anomalies_all_time",
    "delay_anomalies_running",
    "explain_unmatched_flights",
    "flight_cast_failures",
    "flights_batch_run",
    "flights_dated",
    "flights_matched",
    "flights_unmatched",
    "ingest_airports",
    "ingest_flights",
    "predict_arrival_delay",
    "reconcile_flight_feeds",
    "top_departure_airports",
    "top_routes",
    "unmatched_by_carrier",
    "unmatched_by_source",
]
