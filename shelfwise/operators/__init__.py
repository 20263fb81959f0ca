"""DataFrame -> DataFrame building blocks of the lost-sales report and its checks."""

from shelfwise.operators import buybox, report, requests, series, snapshots, stacked, store

__all__ = ["buybox", "report", "requests", "series", "snapshots", "stacked", "store"]
