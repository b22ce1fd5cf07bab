"""Keep the history of a dimension as a stored table, updated from each sheet in turn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from ledgerlake.operators.history import new_history, update_history
from ledgerlake.plans.load import one_row_per_id
from ledgerlake.plans.warehouse import Warehouse

HISTORY = "history"


def load_history(warehouse: Warehouse, table: str, sheet: DataFrame, key: str, day: dt.date) -> DataFrame:
    """Bring the stored history of ``table`` up to its ``sheet`` of ``day``.

    Rows without a key are left out; of several rows of one key the least
    counts.  The new history is a new version of the stored table, so readers
    see the old one until it is complete.
    """
    rows = one_row_per_id(sheet, key)
    known = warehouse.read(HISTORY, table) if warehouse.exists(HISTORY, table) else new_history(rows)
    warehouse.replace(HISTORY, table, update_history(known, rows, key, day))
    return warehouse.read(HISTORY, table)
