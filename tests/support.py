"""Test helpers for comparing Spark results with reference SQL run in DuckDB."""

import io
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from duecast.catalog import JOBS
from duecast.definitions import definition_sql


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the reference SQL definition `name` and return its result."""
    return run_sql(data_dir, definition_sql(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order and floating-point rounding."""
    actual, expected = _to_arrow_table(actual), _to_arrow_table(expected)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    types = {field.name: field.type for field in actual.schema}
    for field in expected.schema:
        if not pa.types.is_list(field.type):
            assert types[field.name] == field.type, field.name
    assert actual.num_rows == expected.num_rows

    sort_columns = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual, sort_columns), _to_sorted_rows(expected, sort_columns)
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: roughly(value) for name, value in expected_row.items()
            }


def roughly(value):
    """Wrap a float in `pytest.approx` to tolerate rounding; return other values unchanged."""
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def index_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect `df` into a dict of rows keyed by `key_columns`, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (
            tuple(row[c] for c in key_columns)
            if len(key_columns) > 1
            else row[key_columns[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Override Spark session config for the duration of a `with` block."""
    original_conf = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def submit_selected_jobs(
    request: pytest.FixtureRequest, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Submit the `job` of each selected test that uses the calling fixture, and yield the futures.

    Jobs run concurrently in a thread pool because each spends most of its time waiting.
    """
    spark = request.getfixturevalue("spark")
    job_names = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def run_job(name: str) -> pa.Table:
        return JOBS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def _to_sorted_rows(table: pa.Table, columns: Iterable[str]) -> list[dict]:
    return sorted(
        table.to_pylist(), key=lambda row: [(row[c] is None, row[c]) for c in columns]
    )
