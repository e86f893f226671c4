"""One-hot encoding of categorical features of any cardinality.

The vocabulary is a materialized table. Low-cardinality features are inlined in the query plan as
literals, and the others are joined. Rows store only the numbers of their active indicators, so both
rows and query plans stay small regardless of vocabulary size.
"""

from bisect import bisect_right
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    create_map,
    expr,
    get,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from duecast.functions.expressions import with_columns, create_small_dataframe
from duecast.functions.label_calendar import KEY
from duecast.functions.tiers import TIERS
from duecast.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from duecast.operators.joins import skew_aware_join, text_key
from duecast.operators.labels import LABEL
from duecast.operators.ranking import with_row_number
from duecast.sources.published import VersionedStore
from duecast.sources.scratch import materialize

CATEGORIES_IN_PLAN = 64

INPUTS_DDL = (
    "feature_no int, feature string, kind string, source_column string, category string"
)
_VOCABULARY_DDL = """
    feature_no int, indicator string, source_column string, category string, n_rows long"""


class UnseenCategoryError(ValueError):
    """Raised when a row to be encoded has a category that was not seen in training."""


@dataclass(frozen=True)
class FeatureSelection:
    """The inputs numbered 1 to `width`, excluding `dropped`. The first `n_numeric` are numeric."""

    n_numeric: int
    width: int
    dropped: Sequence[int] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "dropped", tuple(sorted(self.dropped)))

    def __len__(self) -> int:
        return self.width - len(self.dropped)

    @property
    def numeric(self) -> list[int]:
        return sorted(set(range(1, self.n_numeric + 1)).difference(self.dropped))

    def has(self, number: Column) -> Column:
        return ~number.isin(*self.dropped)

    def number_at(self, place: int) -> int:
        """Return the feature number at zero-based index `place` among the selected inputs."""
        dropped_indices = range(len(self.dropped))
        return (
            place
            + 1
            + bisect_right(
                dropped_indices, place, key=lambda i: self.dropped[i] - 1 - i
            )
        )


def build_vocabulary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number each column's categories in code point order, nulls last, and name their indicators.

    If a column has exactly two categories, the first has no indicator.
    """
    counts_df = (
        rows.select(inline(_category_entries(columns)))
        .groupBy("source_column", "category")
        .count()
    )
    return with_row_number(
        counts_df, ["source_column"], [asc_nulls_last("category")]
    ).selectExpr(
        "source_column",
        "int(place) AS category_no",
        "category",
        """IF(place = 1 AND place_total = 2,
              NULL,
              concat(source_column, '_', coalesce(category, 'null'))) AS indicator""",
        "count AS n_rows",
    )


def is_tier_indicator() -> Column:
    """Return a predicate matching the `Encoder.inputs` rows of the standard overdue tiers."""
    is_known_tier = coalesce(col("category").isin(*TIERS), lit(False))
    return (col("source_column") == "overdue_tiers") & is_known_tier


@dataclass(frozen=True)
class Encoder:
    """Encodes model inputs: the numeric features, then each categorical feature's indicators.

    Attributes:
        numeric: The names of the numeric features.
        sizes: The cardinality of each categorical feature.
        vocabulary: A materialized table with one row per category, holding the `feature_no` of its
            indicator, or 0 if it has none.
    """

    numeric: Sequence[str]
    sizes: Mapping[str, int]
    vocabulary: DataFrame = field(compare=False)

    @classmethod
    def fit(cls, rows: DataFrame, drop_columns: Collection[str] = ()) -> "Encoder":
        """Fit an encoder on feature rows, excluding the features in `drop_columns`."""
        unknown_columns = set(drop_columns) - {*NUMERIC_FEATURES, *CATEGORICAL_FEATURES}
        if unknown_columns:
            raise ValueError(
                f"cannot drop what is not a feature: {', '.join(sorted(unknown_columns))}"
            )
        numeric = [name for name in NUMERIC_FEATURES if name not in drop_columns]
        return cls.of(
            rows, numeric, [c for c in CATEGORICAL_FEATURES if c not in drop_columns]
        )

    @classmethod
    def of(
        cls, rows: DataFrame, numeric: Sequence[str], text: Sequence[str]
    ) -> "Encoder":
        """Fit an encoder on arbitrary `numeric` and categorical (`text`) columns."""
        vocabulary_df = materialize(build_vocabulary(rows, text))
        sizes = dict.fromkeys(text, 0) | dict(
            vocabulary_df.groupBy("source_column").count().collect()
        )
        feature_no = when(isnull("indicator"), 0)
        last_feature_no = len(numeric)
        for source, size in sizes.items():
            last_feature_no += _n_indicators(size)
            feature_no = feature_no.when(
                col("source_column") == source,
                col("category_no") + last_feature_no - size,
            )
        columns = ["indicator", "source_column", "category", "n_rows"]
        return cls(
            list(numeric),
            sizes,
            vocabulary_df.select(feature_no.alias("feature_no"), *columns),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        manifest = VersionedStore(spark, path).manifest()
        return cls.read(spark, f"{path}/{manifest['folders'][0]}", manifest["encoder"])

    def publish(self, spark: SparkSession, path: str) -> None:
        """Publish the encoder to `path`, replacing any previous version."""
        VersionedStore(spark, path).publish(
            lambda version: {
                "folders": [version],
                "encoder": self.write(f"{path}/{version}"),
            }
        )

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, description: Mapping[str, Any]
    ) -> "Encoder":
        vocabulary_df = spark.read.schema(_VOCABULARY_DDL).parquet(
            f"{folder}/vocabulary"
        )
        return cls(**description, vocabulary=vocabulary_df)

    def write(self, folder: str) -> dict[str, Any]:
        """Write the vocabulary to `folder` and return the metadata `read` takes as `description`."""
        self.vocabulary.write.parquet(f"{folder}/vocabulary")
        return {"numeric": self.numeric, "sizes": self.sizes}

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(map(_n_indicators, self.sizes.values()))

    @property
    def inputs(self) -> DataFrame:
        """One row per model input, with the schema `INPUTS_DDL`."""
        numeric_rows = [
            (feature_no, name, "numeric", name, None)
            for feature_no, name in enumerate(self.numeric, 1)
        ]
        indicators_df = self.vocabulary.filter("feature_no > 0").selectExpr(
            "feature_no", "indicator", "'indicator'", "source_column", "category"
        )
        return create_small_dataframe(
            self.vocabulary.sparkSession, numeric_rows, INPUTS_DDL
        ).union(indicators_df)

    def without(self, dropped: Sequence[int] = ()) -> FeatureSelection:
        return FeatureSelection(len(self.numeric), self.width, dropped)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add `inputs`, an array of the numeric features, and `marks`, the active indicators.

        Using one array instead of a column per feature keeps downstream generated code small enough
        for the JVM to compile. An unseen category sets no indicator; `accept` filters out such rows.
        """
        return with_columns(
            self._with_codes(rows),
            inputs=f"CAST(array({', '.join(self.numeric)}) AS array<double>)",
            marks="filter(codes, code -> code > 0)",
        ).drop("codes")

    def matrix(self, rows: DataFrame) -> DataFrame:
        """Return the keys, label and numeric features of `rows`, plus dense 0/1 `indicators`."""
        passthrough_columns = [
            name for name in rows.columns if name in (*KEY, LABEL, *self.numeric)
        ]
        zeros = f"array_repeat(0, {self.width - len(self.numeric)})"
        is_active = f"array_position(codes, at + {len(self.numeric) + 1}) > 0"
        dense_expr = (
            f"transform({zeros}, (zero, at) -> IF({is_active}, 1, zero)) AS indicators"
        )
        return self._with_codes(rows).selectExpr(*passthrough_columns, dense_expr)

    def decode_tier(self, indicators: Column) -> Column:
        """Decode the overdue tier from a matrix row's `indicators`, or null if no tier is set."""
        feature_nos = dict(
            self.inputs.filter(is_tier_indicator())
            .select("category", "feature_no")
            .collect()
        )
        tier_indices = {
            tier: feature_nos[tier] - len(self.numeric) - 1
            for tier in TIERS
            if tier in feature_nos
        }
        cases = [
            when(indicators[index] == 1, tier) for tier, index in tier_indices.items()
        ]
        return coalesce(*cases, lit(None).cast("string"))

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the key, `source_column` and `category` of every value not seen in training."""
        unseen_entries = F.filter(
            _category_entries(self.sizes), lambda _, i: get("codes", i).isNull()
        )
        return self._with_codes(rows.select(*KEY, *self.sizes)).select(
            *KEY, inline(unseen_entries)
        )

    def accept(self, rows: DataFrame, strict: bool = False) -> DataFrame:
        """Filter out rows with unseen categories, or raise `UnseenCategoryError` if `strict`."""
        unseen_row = self.unseen(rows).first() if strict else None
        if unseen_row:
            raise UnseenCategoryError(
                f"loan {unseen_row.loanid}: {unseen_row.source_column} {unseen_row.category!r}"
                " did not occur in training"
            )
        return (
            self._with_codes(rows)
            .filter("forall(codes, code -> code IS NOT NULL)")
            .drop("codes")
        )

    def _with_codes(self, rows: DataFrame) -> DataFrame:
        """Add `codes`: the `feature_no` of each categorical feature's value, or null if unseen."""
        for source, size in self.sizes.items():
            if source in self._listed_codes:
                rows = rows.withColumn(f"{source}_code", self._listed_codes[source])
                continue
            lookup_df = self.vocabulary.filter(col("source_column") == source).select(
                text_key("category"),
                col("feature_no").alias(f"{source}_code"),
                "n_rows",
            )
            keyed_df = rows.select("*", text_key(source))
            rows = skew_aware_join(
                keyed_df, lookup_df, ["text_key"], "left", size
            ).drop("text_key")
        code_columns = [f"{source}_code" for source in self.sizes]
        return with_columns(
            rows, codes=f"CAST(array({', '.join(code_columns)}) AS array<int>)"
        ).drop(*code_columns)

    @cached_property
    def _listed_codes(self) -> dict[str, Column]:
        """Literal map lookups for low-cardinality features. A join would copy the wide rows."""

        def build_binary_key(column: str) -> Column:
            # Cast to binary so that invalid UTF-8 survives the round trip through Python.
            return text_key(column).cast("binary")

        entries = {
            source: []
            for source, size in self.sizes.items()
            if size <= CATEGORIES_IN_PLAN
        }
        low_cardinality_df = self.vocabulary.filter(col("source_column").isin(*entries))
        for source, *entry in low_cardinality_df.select(
            "source_column", build_binary_key("category"), "feature_no"
        ).collect():
            entries[source] += map(lit, entry)
        return {
            source: try_element_at(
                create_map(*literals).cast("map<binary, int>"), build_binary_key(source)
            )
            for source, literals in entries.items()
        }


def collect_feature_names(where: Column) -> Column:
    """Aggregate the names of the `Encoder.inputs` rows matching `where`, in `feature_no` order."""
    return sort_array(collect_list(when(where, struct("feature_no", "feature"))))[
        "feature"
    ]


def _n_indicators(n_categories: int) -> int:
    return 1 if n_categories == 2 else n_categories


def _category_entries(columns: Collection[str]) -> Column:
    struct_exprs = ", ".join(
        f"('{name}' AS source_column, {name} AS category)" for name in columns
    )
    return expr(f"array({struct_exprs})").cast(
        "array<struct<source_column: string, category: string>>"
    )
