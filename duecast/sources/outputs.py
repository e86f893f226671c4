"""Storage for job outputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duecast.sources.published import VersionedStore, PublishedTable
from duecast.sources.scratch import create_scratch_folder


class OutputStore:
    """Stores named outputs under `out_dir`, or under a new scratch directory if it is None."""

    def __init__(self, spark: SparkSession, out_dir: str | None):
        self.spark = spark
        self.root = str(out_dir or create_scratch_folder(spark))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named output has been committed."""
        return VersionedStore(self.spark, self.path(name)).exists()

    def table(self, name: str, by_month: str | None = None) -> PublishedTable:
        return PublishedTable(self.spark, self.path(name), by_month)

    def replace(
        self, name: str, rows: DataFrame, by_month: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows` and read it back."""
        table = self.table(name, by_month)
        table.replace(rows)
        return table.read()

    def replace_month(self, name: str, rows: DataFrame, label_month: date) -> DataFrame:
        """Overwrite one label month partition with `rows`, preserving row order, and read it back."""
        table = PublishedTable(
            self.spark, self.path(name), "label_month", keep_layout=True
        )
        table.replace_months(rows, retire=lambda month: month == label_month)
        return table.read().filter(f"label_month = DATE '{label_month}'")
