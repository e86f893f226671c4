"""Recommended SparkSession configuration. Jobs also run on any caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods over 8000 bytes, so skip whole-stage codegen for those stages.
    HUGE_METHOD_LIMIT_KEY: "8000",
    # Jobs share most of their stages, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("duecast").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_codegen_method_limit(spark: SparkSession) -> None:
    """Set `HUGE_METHOD_LIMIT_KEY` to the recommended value unless it is already configured.

    With Spark's default, the generated code for wide feature rows is interpreted, not JIT-compiled.
    """
    if spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(HUGE_METHOD_LIMIT_KEY, RECOMMENDED_CONF[HUGE_METHOD_LIMIT_KEY])
