"""Joins that keep partitions balanced when the join key is skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType

BROADCAST_BYTES_SETTING = "spark.hazeline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20

_SALTS = 4096

# Keys are counted in this many hash buckets, which limits the table of hot buckets to about a megabyte.
_CELLS = 1 << 16


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized table's summed row sizes are within ``spark.hazeline.broadcastBytes``."""
    row_bytes = F.lit(16 + 8 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, NumericType):
            row_bytes += F.octet_length(F.to_json(F.struct(field.name)))
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join salted by a hash of ``spread_by``, distributing each key's rows across many tasks.

    Each ``lookup_df`` row is replicated only for the salts that its key uses, so rare keys stay cheap.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(_SALTS)))
    replicated = salted.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    return salted.join(replicated, [join_key, "_salt"], how).drop("_salt")


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    spread_by: str,
    rows_per_salt: int = 100_000,
) -> DataFrame:
    """Inner join a materialized ``left_df`` whose keys are mostly rare, salting only the hot keys.

    This avoids the second shuffle of :func:`salted_join`. Rows are counted by the hash bucket of
    their key. A bucket gets one salt per ``rows_per_salt`` rows, or per twice the mean bucket size if
    that is larger. ``right_df`` is therefore expected to grow by at most 50%, regardless of skew.
    """
    bucket = F.pmod(F.xxhash64(join_key), F.lit(_CELLS)).alias("_cell")
    target_rows = F.greatest(
        F.lit(rows_per_salt), 2 * F.sum("count").over(Window.partitionBy()) / _CELLS
    )
    hot_buckets = (
        left_df.groupBy(bucket)
        .count()
        .select("_cell", F.ceil(F.col("count") / target_rows).alias("_salts"))
        .filter("_salts > 1")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.select("*", bucket)
            .join(F.broadcast(hot_buckets), "_cell", "left")
            .fillna({"_salts": 1})
            .drop("_cell")
        )

    salted = (
        with_salt_count(left_df)
        .withColumn("_salt", F.pmod(F.xxhash64(spread_by), "_salts"))
        .drop("_salts")
    )
    replicated = (
        with_salt_count(right_df)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
        .drop("_salts")
    )
    return salted.join(replicated, [join_key, "_salt"]).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join a materialized lookup table with one row per key, using a broadcast if it fits and a shuffle otherwise.

    If ``df`` may be skewed on the join key, pass a high-cardinality column as ``spread_by`` to salt the shuffle.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, how)
    return (
        salted_join(df, lookup_df, join_key, spread_by, how)
        if spread_by
        else df.join(lookup_df, join_key, how)
    )
