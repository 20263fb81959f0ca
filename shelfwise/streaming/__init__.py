"""Structured Streaming ingestion of the exports."""

from shelfwise.streaming import ingest

__all__ = ["ingest"]
