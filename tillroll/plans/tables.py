"""Raw and valid tables of one data directory, each looked up when first asked for."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.valid_store import valid_table
from tillroll.sources.raw import RAW_TABLES, read_raw


class Tables:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._raw: dict[str, DataFrame] = {}
        self._valid: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_raw(self.spark, self.data_dir, table)
        return self._raw[table]

    def valid(self, table: str) -> DataFrame:
        if table not in self._valid:
            self._valid[table] = valid_table(self.spark, self.data_dir, table)
        return self._valid[table]

    @cached_property
    def all_raw(self) -> dict[str, DataFrame]:
        return {t: self.raw(t) for t in RAW_TABLES}

    @cached_property
    def all_valid(self) -> dict[str, DataFrame]:
        return {t: self.valid(t) for t in RAW_TABLES}
