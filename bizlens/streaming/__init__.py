"""Incremental jobs on Structured Streaming with exactly-once per-batch upserts."""

from bizlens.streaming.batches import BatchTable
from bizlens.streaming.jobs import (current_plan_upsert, hourly_event_counts_stream,
                                    incremental_order_lines, streaming_closing_balance,
                                    streaming_visit_summary)

__all__ = ["BatchTable", "current_plan_upsert", "hourly_event_counts_stream",
           "incremental_order_lines", "streaming_closing_balance"]
