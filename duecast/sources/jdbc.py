"""Read the ledger tables directly from their relational database over JDBC."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duecast.sources.book import LoanBook
from duecast.sources.schemas import TABLE_SCHEMAS

# Column used to range-partition each table's read across JDBC connections.
JDBC_PARTITION_COLUMNS = {
    "loans": "officer_id",
    "loan_installments": "due_date",
    "loan_transactions": "txn_no",
}


def read_ledger_table(
    spark: SparkSession,
    url: str,
    table: str,
    connections: int = 16,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a ledger table in parallel. Filters on the result are pushed down to the database."""
    options = {"fetchsize": "10000", **(properties or {})}
    if table in JDBC_PARTITION_COLUMNS:
        partition_col = JDBC_PARTITION_COLUMNS[table]
        bounds_query = f"(SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {table}) bounds"
        lower_bound, upper_bound = spark.read.jdbc(
            url, bounds_query, properties=options
        ).first()
        if lower_bound is not None:
            options |= {
                "partitionColumn": partition_col,
                "lowerBound": str(lower_bound),
                "upperBound": str(upper_bound),
                "numPartitions": str(connections),
            }
    df = spark.read.jdbc(url, table, properties=options)
    declared_types = TABLE_SCHEMAS[table]
    return df.withColumns(
        {
            name: col(name).cast(declared_types[name.lower()])
            for name, dtype in df.dtypes
            if dtype.startswith("decimal") and name.lower() in declared_types
        }
    )


def open_jdbc_book(
    url: str,
    snapshots_df: DataFrame,
    connections: int = 16,
    properties: Mapping[str, str] | None = None,
) -> LoanBook:
    """Build a loan book from a snapshot DataFrame and the ledger tables at a JDBC URL."""
    spark = snapshots_df.sparkSession

    def load_table(table: str) -> DataFrame:
        if table == "loan_snapshots":
            return snapshots_df
        return read_ledger_table(spark, url, table, connections, properties)

    return LoanBook(spark, load_table)
