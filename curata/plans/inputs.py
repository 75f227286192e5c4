"""Reading a data folder's tables for the plans, and shared job parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from curata.sources.tables import read_table

UTC = dt.timezone.utc

# Default load instant of the jobs: after every load recorded in the shipped
# history tables (monthly loads from 2022-01 to 2024-12).
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 2, 0, tzinfo=UTC)


class Inputs:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def orders(self) -> DataFrame:
        return self.table("purchase_orders")

    @property
    def lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def customer_history(self) -> DataFrame:
        return self.table("customer_metric_versions")

    @property
    def demand_history(self) -> DataFrame:
        return self.table("demand_versions")

    @property
    def nations(self) -> DataFrame:
        return self.table("nation")

    @property
    def events(self) -> DataFrame:
        return self.table("events")
