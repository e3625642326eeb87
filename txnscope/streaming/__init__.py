"""Uploads that arrive in a watched folder, as Structured Streaming jobs."""

from txnscope.streaming.ingest import ingest_on_arrival
from txnscope.streaming.scoring import score_on_arrival

__all__ = ["ingest_on_arrival", "score_on_arrival"]
