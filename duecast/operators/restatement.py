"""Row-level diff between two versions of the training set."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from duecast.functions.expressions import with_columns
from duecast.functions.label_calendar import KEY
from duecast.operators.segments import segment_column

# Tolerance for rounding error in finite doubles, either absolute or relative to the old value.
TOLERANCE = 1e-9


def diff_training_sets(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per `added`, `removed` or `changed` key, with its old and new segment.

    For a changed row, `changed_columns` lists the columns that differ, sorted by name.
    """

    def changed_column_expr(name: str, dtype: str) -> str:
        is_equal = f"old.{name} <=> new.{name}"
        if dtype == "double":
            is_equal += f""" OR abs(old.{name}) < double('inf')
                AND abs(new.{name} - old.{name}) <= {TOLERANCE} * greatest(abs(old.{name}), 1)"""
        return f"IF({is_equal}, NULL, '{name}')"

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        values = struct(*df.drop(*KEY).columns).alias(alias)
        return df.select(*KEY, values, segment_column().alias(f"{alias}_segment"))

    change_exprs = ", ".join(
        changed_column_expr(*column) for column in sorted(new.drop(*KEY).dtypes)
    )
    compared = with_columns(
        pack_values(old, "old").join(pack_values(new, "new"), KEY, "full"),
        change_type="IF(old IS NULL, 'added', IF(new IS NULL, 'removed', 'changed'))",
        changed_columns=f"IF(old IS NULL OR new IS NULL, array(), array_compact(array({change_exprs})))",
    )
    differences = compared.filter(
        "change_type != 'changed' OR size(changed_columns) > 0"
    )
    return differences.select(
        *KEY, "change_type", "changed_columns", "old_segment", "new_segment"
    )
