"""Access to the loan book: four ledger tables, the monthly snapshot panel and its updates."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duecast.concurrency import run_concurrently
from duecast.sources.published import PublishedTable
from duecast.sources.schemas import enforce_schema

CORE_TABLES = (
    "loan_snapshots",
    "loans",
    "loan_products",
    "loan_installments",
    "loan_transactions",
)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or (optionally partitioned) directory."""
    return f"{data_dir}/{table}.parquet"


class LoanBook:
    """Loads each table lazily and validates it against its declared schema.

    `loader` maps a table name to a DataFrame, so tables can come from files, a catalog or a database.
    """

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._load = loader
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = enforce_schema(self._load(name), name)
        return self._opened[name]

    def with_table(self, name: str, df: DataFrame) -> "LoanBook":
        """Return a copy of this loan book with the table `name` replaced by `df`."""
        return LoanBook(
            self.spark, lambda table: df if table == name else self.table(table)
        )

    def check_schemas(self) -> None:
        """Eagerly validate the snapshot and ledger schemas so that a job fails fast on a mismatch."""
        run_concurrently(self.spark, self.table, CORE_TABLES)

    @property
    def products(self) -> DataFrame:
        return self.table("loan_products")

    @property
    def loans(self) -> DataFrame:
        return self.table("loans")

    @property
    def installments(self) -> DataFrame:
        return self.table("loan_installments")

    @property
    def transactions(self) -> DataFrame:
        return self.table("loan_transactions")

    @property
    def snapshots(self) -> DataFrame:
        return self.table("loan_snapshots")

    @property
    def snapshot_updates(self) -> DataFrame:
        return self.table("snapshot_updates")


Source = str | LoanBook


def open_book(spark: SparkSession, source: Source) -> LoanBook:
    """Open the loan book in the directory `source`, or return `source` if it is already a LoanBook.

    A table that a job has published in that directory, such as the merged snapshot panel, takes
    precedence over the plain Parquet table of the same name.
    """
    if isinstance(source, LoanBook):
        return source

    def load_table(table: str) -> DataFrame:
        published = PublishedTable(spark, f"{source}/{table}")
        return (
            published.read()
            if published.exists()
            else spark.read.parquet(table_path(source, table))
        )

    return LoanBook(spark, load_table)
