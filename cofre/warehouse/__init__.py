"""A layered warehouse of named Parquet tables with atomic writes."""

from cofre.warehouse.layers import Warehouse
from cofre.warehouse.table import Batch, Change, MicroBatch, Table, key_bounds

__all__ = ["Batch", "Change", "MicroBatch", "Table", "Warehouse", "key_bounds"]
