"""Streaming and stateful jobs over the front end's request log."""

from reelstat.streaming.visits import (
    copy_replaced_files,
    counter_hits,
    counter_hits_timed,
    hourly_visit_counts,
    hourly_visit_stream,
    read_hit_stream,
    read_hourly_visits,
    read_visit_total,
    run_hourly_visits,
    run_visit_counter,
    running_visit_count,
    start_hourly_visits,
    start_visit_counter,
    visit_count,
)

__all__ = [
    "copy_replaced_files", "counter_hits", "counter_hits_timed", "hourly_visit_counts", "hourly_visit_stream",
    "read_hit_stream", "read_hourly_visits", "read_visit_total", "run_hourly_visits",
    "run_visit_counter", "running_visit_count", "start_hourly_visits", "start_visit_counter",
    "visit_count",
]
