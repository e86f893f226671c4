"""Locate and read the monthly snapshot exports delivered by the upstream system."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, raise_error, when

from duecast.sources.files import Folder
from duecast.sources.schemas import enforce_schema

# Export names use English month abbreviations regardless of the system locale.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
# Upstream month format: YYYY-MM-01.
MONTH_PATTERN = r"\A(?!0000)[0-9]{4}-(0[1-9]|1[0-2])-01\z"


def export_suffix(month: date) -> str:
    """Return the file name suffix of a month's export, e.g. `Dec2020`."""
    return f"{MONTH_NAMES[month.month - 1]}{month.year}"


def parse_month(month_col: Column) -> Column:
    """Parse a strict YYYY-MM-01 string into a date; return null for any other value."""
    return when(month_col.rlike(MONTH_PATTERN), month_col.try_cast("date"))


def find_export(spark: SparkSession, export_dir: str, month: date) -> str:
    """Return the path of the single export in `export_dir` whose name matches `month`."""
    suffix = export_suffix(month)
    folder = Folder(spark, export_dir)
    matches = [
        name
        for name in folder.names()
        if name.removesuffix(".parquet").endswith(suffix)
    ]
    if not matches:
        raise FileNotFoundError(
            f"no export whose name ends in {suffix} in {export_dir}"
        )
    if len(matches) > 1:
        raise ValueError(
            f"several exports for {suffix} in {export_dir}: {', '.join(matches)}"
        )
    return f"{folder.path}/{matches[0]}"


def read_export(spark: SparkSession, export_dir: str, month: date) -> DataFrame:
    """Read a month's export as typed snapshot rows. A malformed month fails the job that reads it."""
    df = enforce_schema(
        spark.read.parquet(find_export(spark, export_dir, month)), "snapshot_export"
    )
    month_col = col("snapshot_month")
    parse_error = raise_error(
        format_string("snapshot_month '%s' is not YYYY-MM-01", month_col)
    )
    return df.withColumn(
        "snapshot_month", coalesce(parse_month(month_col), parse_error)
    )
