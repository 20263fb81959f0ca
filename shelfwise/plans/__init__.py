"""End-to-end jobs composed from the operators."""

from shelfwise.plans import faithful, jobs, runs, weekly

__all__ = ["faithful", "jobs", "runs", "weekly"]
