"""Structured Streaming jobs: live staging, delivery dedup and routing, live reconciliation."""

from reckon.streaming.jobs import (
    dedupe_sink,
    leak_rate_sink,
    purchase_stream,
    read_stream,
    reconcile_stream,
    route_stream,
    run_to_completion,
)

__all__ = [
    "dedupe_sink",
    "leak_rate_sink",
    "purchase_stream",
    "read_stream",
    "reconcile_stream",
    "route_stream",
    "run_to_completion",
]
