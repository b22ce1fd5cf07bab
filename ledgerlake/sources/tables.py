"""Read the workbook sheets that have been landed as Parquet tables in a folder.

Each sheet ``name`` is stored as ``<folder>/<name>.parquet`` and read with its
declared schema, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.marts import mart_sales_performance
from ledgerlake.operators.staging import (
    stg_date,
    stg_distributors,
    stg_products,
    stg_salespersons,
    stg_targets,
    stg_transactions,
)
from ledgerlake.schemas import schema_for


def read_sheet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed sheet as a DataFrame with its declared schema."""
    return spark.read.schema(schema_for(name)).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class SheetFolder:
    """Raw sheets, staging models and the sales mart over one folder of landed sheets.

    Every accessor returns a lazy DataFrame; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def raw(self, name: str) -> DataFrame:
        return read_sheet(self.spark, self.folder, name)

    def transactions(self) -> DataFrame:
        return stg_transactions(self.raw("transactions"))

    def products(self) -> DataFrame:
        return stg_products(self.raw("products"))

    def distributors(self) -> DataFrame:
        return stg_distributors(self.raw("distributors"))

    def salespersons(self) -> DataFrame:
        return stg_salespersons(self.raw("salespersons"))

    def targets(self) -> DataFrame:
        return stg_targets(self.raw("monthly_targets"))

    def calendar(self) -> DataFrame:
        return stg_date(self.raw("date_table"))

    def sales(self) -> DataFrame:
        """The wide sales mart computed over the staged sheets."""
        return mart_sales_performance(
            self.transactions(), self.products(), self.distributors(), self.salespersons(), self.calendar()
        )


class WarehouseTables(SheetFolder):
    """The same accessors over a warehouse: staging over the stored raw tables, the stored mart.

    Reports that read ``sales()`` then scan the published mart (partitioned
    by year) instead of joining the staged tables again.
    """

    def __init__(self, spark: SparkSession, warehouse):
        super().__init__(spark, warehouse.root)
        self.warehouse = warehouse

    def raw(self, name: str) -> DataFrame:
        return self.warehouse.read("raw", name)

    def sales(self) -> DataFrame:
        if self.warehouse.exists("mart", "mart_sales_performance"):
            return self.warehouse.read("mart", "mart_sales_performance")
        return super().sales()
