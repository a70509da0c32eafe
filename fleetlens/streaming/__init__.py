"""Structured Streaming jobs over landed files, each with its own checkpoint."""

from fleetlens.streaming.catalog import current_catalog, current_rejects, run_catalog_stream
from fleetlens.streaming.jobs import (
    run_counter_point_stream,
    run_counter_stream,
    run_envelope_stream,
    run_fanout_streams,
    run_host_streams,
    run_node_sync_stream,
    run_placement_sync_stream,
)
from fleetlens.streaming.rollups import current_rollups, run_rollup_stream

__all__ = [
    "current_catalog",
    "current_rejects",
    "current_rollups",
    "run_catalog_stream",
    "run_counter_point_stream",
    "run_counter_stream",
    "run_envelope_stream",
    "run_fanout_streams",
    "run_host_streams",
    "run_node_sync_stream",
    "run_placement_sync_stream",
    "run_rollup_stream",
]
