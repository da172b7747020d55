"""Bounded, resumable Structured Streaming runs."""

from lakeshore.streaming.runs import drain, start_stateful

__all__ = ["drain", "start_stateful"]
