"""Equi-joins against lookups and aggregates.

No join here carries a broadcast hint. Lookups are tiny Parquet files, so the planner
broadcasts them from file statistics (``spark.sql.autoBroadcastJoinThreshold``); per-group
aggregates are measured at run time by adaptive execution, which turns the planned
sort-merge join into a broadcast join only when the materialised side is under the
threshold, and otherwise keeps the sort-merge join and splits skewed partitions
(``spark.sql.adaptive.skewJoin.enabled``). Sizes are therefore always checked by Spark,
and a shuffle join is the path beyond the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.schema import DIMENSIONS


def lookup_label(df: DataFrame, lookup: DataFrame, foreign_key: str, name: str) -> DataFrame:
    """Left join adding the label of the lookup row whose id equals ``foreign_key``.

    A null or unmatched key gets a null label; every input row is kept once (lookup ids
    are unique).
    """
    key = f"_{name}_lookup_id"
    side = lookup.select(F.col("id").alias(key), F.col("label").alias(name))
    return df.join(side, df[foreign_key] == side[key], "left").drop(key)


def denormalize(sales: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Every sales row with the label of each of its five dimensions beside the ids."""
    out = sales
    for name, dim in DIMENSIONS.items():
        out = lookup_label(out, lookups[name], dim.foreign_key, name)
    return out


def join_aggregates(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of two aggregates on their group key."""
    return left.join(right, list(keys), "left")


def align_periods(current: DataFrame, previous: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join of two per-key aggregates, so keys present in one period only stay."""
    return current.join(previous, list(keys), "full")


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key, as grouping treats it.

    The keys appear once in the result. Without keys the right side is joined on a
    constant; used for one-row statistics, which the planner broadcasts.
    """
    keys = list(keys)
    if not keys:
        one = F.lit(1)
        return left.withColumn("_one", one).join(right.withColumn("_one", one), "_one", how).drop("_one")
    renamed = right.select(*[F.col(c).alias(f"_right_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_right_{k}" for k in keys])


def attach_group_stats(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Give every row the statistics of its group (null keys form a group too).

    With keys this is an equi-join on them. Without keys the statistics are one row, joined
    on a constant: the planner sizes a global aggregate at one row and broadcasts it.
    """
    return join_on_keys(df, stats, keys, "inner")
