"""End-to-end tests for the training set and scoring features."""

from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from duecast.operators.features import TRAINING_COLUMNS
from duecast.plans import features, quality
from duecast.settings import Settings
from duecast.sources.outputs import OutputStore
from tests.books import APRIL, FEBRUARY, MARCH, ms, read_book, write_book
from tests.support import assert_same_rows, index_by_key, run_reference_query

MAY_RUN_SETTINGS = Settings(as_of=date(2021, 5, 5))


@pytest.fixture(scope="module")
def labelled(small_book) -> pa.Table:
    """Return the expected training rows for January through April."""
    return run_reference_query(small_book, "labelled_rows")


def test_training_month_can_be_built_independently(spark, small_book, labelled):
    april_df = features.training_month(spark, small_book, month=APRIL)
    assert april_df.columns == TRAINING_COLUMNS
    assert_same_rows(april_df, labelled.filter(pc.field("label_month") == APRIL))


def test_scoring_features_do_not_leak_post_cutoff_data(spark, small_book, tmp_path):
    cutoff = ms("2021-04-01")
    tables = read_book(small_book)
    pre_cutoff_txns = [
        row for row in tables["loan_transactions"] if row["txn_date"] < cutoff
    ]
    assert len(pre_cutoff_txns) < len(tables["loan_transactions"])
    for row in tables["loan_installments"]:
        if (row["paid_date"] or 0) >= cutoff:
            row["paid_date"] = None
        if (row["changed_date"] or 0) >= cutoff:
            row.update(changed_date=None, is_rescheduled=0, is_postponed=0)
    point_in_time_book = write_book(
        tmp_path, **tables | {"loan_transactions": pre_cutoff_txns}
    )

    assert_same_rows(
        features.scoring_features(spark, point_in_time_book),
        run_reference_query(small_book, "scoring_features"),
    )


def test_refresh_adds_new_month_and_drops_oldest(spark, small_book, tmp_path, labelled):
    table = OutputStore(spark, tmp_path).table("training_set", by_month="label_month")
    existing_rows = labelled.filter(pc.field("label_month") < APRIL)
    table.replace(spark.createDataFrame(existing_rows))
    retained_partitions = [
        name for name in table.manifest()["folders"] if "2021-01" not in name
    ]

    for _ in range(2):
        summary_df = features.refresh_training_set(
            spark, small_book, MAY_RUN_SETTINGS, tmp_path
        )
        assert table.months() == [FEBRUARY, MARCH, APRIL]
        assert table.manifest()["folders"][:2] == retained_partitions
        assert_same_rows(
            table.read(), labelled.filter(pc.field("label_month") >= FEBRUARY)
        )

    april_rows = labelled.filter(pc.field("label_month") == APRIL)
    assert tuple(index_by_key(summary_df, "label_month")[APRIL][1:]) == pytest.approx(
        (
            april_rows.num_rows,
            pc.sum(april_rows["pay_status"]).as_py(),
            pc.sum(april_rows["principal"]).as_py(),
            pc.mean(april_rows["avg_time_betw_payments"]).as_py(),
        )
    )
