"""NULL-safe equi-joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once.

    Catalyst turns ``<=>`` into ordinary hash keys, so this plans as a normal
    sort-merge or hash join, and AQE may still broadcast a small side.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    joined = left.join(renamed, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return joined
    if how in ("full", "outer", "full_outer", "fullouter"):
        joined = joined.select(
            *[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) if k in keys else F.col(k) for k in left.columns],
            *[F.col(c) for c in renamed.columns if not c.startswith("_r_")],
            *[F.col(f"_r_{k}") for k in keys],
        )
    return joined.drop(*[f"_r_{k}" for k in keys])
