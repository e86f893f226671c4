"""Tests for skew-aware joins and materialized intermediate tables."""

from pathlib import Path

import pytest

from duecast.operators import joins, labels
from duecast.sources.scratch import materialize, release_materialized
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_with_hot_key_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", 10)
    skewed_df = spark.range(900).selectExpr("id", "if(id % 3 = 0, 0, id % 200) AS key")
    lookup_df = (
        skewed_df.filter("key < 150")
        .groupBy("key")
        .count()
        .selectExpr("*", "count AS n_rows")
    )
    joined_df = joins.skew_aware_join(skewed_df, lookup_df, ["key"], how)
    assert "BroadcastHashJoin LeftAnti" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df.drop("n_rows"), "key", how))


@pytest.mark.parametrize("products_in_plan", [1, 100])
def test_listed_flag_is_correct_for_any_catalogue_size(
    spark, monkeypatch, products_in_plan
):
    monkeypatch.setattr(labels, "PRODUCTS_IN_PLAN", products_in_plan)
    loans_df = spark.range(4).selectExpr("nullif(id, 0) AS product_id")
    flagged_df = labels.with_listed_flag(loans_df, spark.range(2, 9).toDF("product_id"))
    assert dict(flagged_df.collect()) == {None: False, 1: False, 2: True, 3: True}


def test_only_materialized_tables_can_be_released(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    with pytest.raises(KeyError):
        release_materialized(spark.read.parquet(f"{tmp_path}/given"))
    materialized_df = materialize(spark.range(3))
    scratch_dir = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
    release_materialized(materialized_df)
    assert (tmp_path / "given").exists() and not scratch_dir.exists()
