"""Build one encoded dataset per segment from the training set, without redundant features."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get, inline, lit, struct

from duecast.concurrency import run_concurrently
from duecast.functions.expressions import union_by_name
from duecast.functions.label_calendar import KEY
from duecast.operators.correlation import find_redundant_features
from duecast.operators.encoding import Encoder, FeatureSelection
from duecast.operators.labels import LABEL
from duecast.operators.segments import SEGMENTS, validate_segment, with_segments
from duecast.settings import Settings
from duecast.sources.published import VersionedStore
from duecast.sources.scratch import materialize


def encode_training(
    training_df: DataFrame, settings: Settings
) -> tuple[Encoder, DataFrame]:
    """Fit the encoder, and return it with the segmented, adjusted and encoded training rows."""
    encoder = Encoder.fit(training_df, settings.drop_columns)
    encoded_df = encoder.encode(with_segments(training_df))
    return encoder, materialize(
        encoded_df.select(*KEY, "segment", LABEL, "inputs", "marks")
    )


@dataclass(frozen=True)
class SegmentData:
    """Encoded training rows with key, `segment` and label, and each segment's selected features.

    A segment without rows has no entry in `kept`.
    """

    encoder: Encoder
    rows: DataFrame
    kept: Mapping[str, FeatureSelection]

    @classmethod
    def prepare(cls, training_df: DataFrame, settings: Settings) -> "SegmentData":
        """Encode the training set and drop redundant features.

        Only the numbers of the dropped features are collected to the driver.
        """
        encoder, encoded_df = encode_training(training_df, settings)
        by_segment = find_redundant_features(
            encoded_df, encoder, settings.correlation_limit
        ).groupBy("segment")
        dropped = by_segment.agg(
            expr("collect_list(IF(is_dropped, feature_no, NULL))")
        ).collect()
        return cls(
            encoder,
            encoded_df,
            {
                name: encoder.without(feature_nos)
                for name, feature_nos in sorted(dropped)
            },
        )

    @property
    def features(self) -> DataFrame:
        """One row per feature and `segment`, with an `is_kept` flag for selected features."""
        flags = [
            struct(lit(s), selection.has(col("feature_no")))
            for s, selection in self.kept.items()
        ]
        flags_array = array(*flags).cast(
            "array<struct<segment: string, is_kept: boolean>>"
        )
        return self.encoder.inputs.select("feature_no", "feature", inline(flags_array))

    def dataset(self, segment: str) -> DataFrame:
        """Return a segment's keys, label and selected features.

        Numeric features become named columns, and `marks` lists the active indicators.
        """
        selection = self.kept.get(validate_segment(segment), self.encoder.without())
        numeric_cols = [
            get("inputs", no - 1).alias(self.encoder.numeric[no - 1])
            for no in selection.numeric
        ]
        indicators = F.filter(
            "marks", lambda feature_no: selection.has(feature_no)
        ).alias("marks")
        return self.rows.filter(col("segment") == segment).select(
            *KEY, LABEL, *numeric_cols, indicators
        )

    def publish(self, path: str) -> None:
        """Atomically publish the three segment datasets, the encoder and the `features` table."""
        spark = self.rows.sparkSession
        tables = {"features": self.features} | {
            name: self.dataset(name) for name in SEGMENTS
        }

        def write_version(version: str) -> dict[str, Any]:
            folder = f"{path}/{version}"
            run_concurrently(
                spark,
                lambda name: tables[name].write.parquet(f"{folder}/{name}"),
                tables,
            )
            dropped = {
                segment: selection.dropped for segment, selection in self.kept.items()
            }
            return {
                "folders": [version],
                "encoder": self.encoder.write(folder),
                "dropped": dropped,
            }

        VersionedStore(spark, path).publish(write_version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentData":
        """Load the published datasets. A numeric feature is null in segments that dropped it."""
        manifest = VersionedStore(spark, path).manifest()
        folder = f"{path}/{manifest['folders'][0]}"
        encoder = Encoder.read(spark, folder, manifest["encoder"])
        selections = {
            name: encoder.without(feature_nos)
            for name, feature_nos in manifest["dropped"].items()
        }

        def read_segment(segment: str) -> DataFrame:
            df = spark.read.parquet(f"{folder}/{segment}")
            stored_cols = set(df.columns)
            values = [
                name if name in stored_cols else "NULL" for name in encoder.numeric
            ]
            inputs_sql = f"CAST(array({', '.join(values)}) AS array<double>) AS inputs"
            return df.selectExpr(
                *KEY, f"'{segment}' AS segment", LABEL, inputs_sql, "marks"
            )

        return cls(encoder, union_by_name(map(read_segment, SEGMENTS)), selections)
