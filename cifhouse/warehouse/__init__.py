"""Warehouse tables, stored as plain Parquet directories under a single root."""

from cifhouse.warehouse.definitions import NoSuchTableError
from cifhouse.warehouse.tables import DEFAULT_BUCKETS, StreamBatch, Warehouse

__all__ = ["DEFAULT_BUCKETS", "NoSuchTableError", "StreamBatch", "Warehouse"]
