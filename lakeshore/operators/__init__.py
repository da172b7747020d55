"""DataFrame -> DataFrame building blocks shared by the jobs."""

from lakeshore.operators.aggregates import conditional_counts, latest_per_key
from lakeshore.operators.joins import broadcast_if_small, fits_broadcast, lookup_exact, salted_left_join
from lakeshore.operators.ranking import top_k
from lakeshore.operators.relational import (
    fill_missing,
    filter_any_rule,
    filter_threshold,
)
from lakeshore.operators.runs import runs_of_rows
from lakeshore.operators.sets import PRESENCE, feed_presence, only_in, present_in_both
from lakeshore.operators.windows import running_mean, spread_for_windows, whole_group_mean

__all__ = [
    "PRESENCE",
    "broadcast_if_small",
    "conditional_counts",
    "feed_presence",
    "fits_broadcast",
    "fill_missing",
    "filter_any_rule",
    "filter_threshold",
    "latest_per_key",
    "lookup_exact",
    "only_in",
    "present_in_both",
    "running_mean",
    "runs_of_rows",
    "salted_left_join",
    "spread_for_windows",
    "top_k",
    "whole_group_mean",
]
