"""SparkSession helpers for the CLI and tests. Jobs run in any session without modifying its configuration."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # A reading takes about four bytes in Parquet, so the default minimum split size of 4 MB is a million rows.
    "spark.sql.files.openCostInBytes": "256k",
    # Streaming and iterative jobs repeatedly run the same few dozen query plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of each column operation takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is determined by ``spark-submit``."""
    builder = SparkSession.builder.appName("hazeline").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` in a cloned session with ``settings`` applied, so other queries are unaffected."""
    spark = df.sparkSession
    view_name = f"hazeline_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
