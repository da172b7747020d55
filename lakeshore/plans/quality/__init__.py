"""Data-quality reports across domains: rows dropped by exact lookups and
keys repeated in the tables that jobs join to."""

from lakeshore.plans.quality.jobs import join_key_repeats, lookup_rejects

__all__ = ["join_key_repeats", "lookup_rejects"]
