"""Fleet telemetry: decode car sensor messages, enrich them from the car
registry and two dimensions, raise rule-based alerts, generate readings."""

from lakeshore.plans.fleet.jobs import (
    alert_rule_counts,
    car_logbook,
    car_speed_profile,
    decode_sensor_messages,
    detect_alerts,
    distinct_sensor_events,
    enrich_sensor_events,
    enrichment_gaps,
    fleet_alerts_from_raw,
    generate_sensor_events,
    running_alerts_per_car,
    sensor_decode_failures,
    speeding_episodes,
    top_alerting_drivers,
)

__all__ = [
    "alert_rule_counts",
    "car_logbook",
    "car_speed_profile",
    "decode_sensor_messages",
    "detect_alerts",
    "distinct_sensor_events",
    "enrich_sensor_events",
    "enrichment_gaps",
    "fleet_alerts_from_raw",
    "generate_sensor_events",
    "running_alerts_per_car",
    "sensor_decode_failures",
    "speeding_episodes",
    "top_alerting_drivers",
]
