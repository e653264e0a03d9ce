"""Join helpers shared by the operators."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "_null_key_salt"


def left_join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    spread_by: list[str] | None = None,
) -> DataFrame:
    """Left equi-join on ``keys`` that keeps every left row once per match.

    A left row with a null key can never match, but a plain hash join still
    sends all such rows to the one partition that null hashes to.  Here they
    get a deterministic salt from ``spread_by`` (default: all left columns),
    while right rows carry salt 0, so the rows spread over all
    partitions and still find no partner.  Hot non-null
    keys are left to adaptive execution, which splits skewed partitions.

    The right salt is computed from the keys, as a hash modulo 1: the optimizer
    takes a constant out of the join keys, and rows are then dealt without the salt.

    The result has the left columns in order, then the right non-key columns.
    """
    any_null = reduce(or_, [F.col(k).isNull() for k in keys])
    spread_cols = spread_by or left.columns
    salt = F.when(any_null, F.xxhash64(*spread_cols)).otherwise(F.lit(0).cast("bigint"))
    salted_left = left.withColumn(_SALT, salt)
    salted_right = right.withColumn(_SALT, F.pmod(F.xxhash64(*keys), F.lit(1).cast("bigint")))
    joined = salted_left.join(salted_right, on=[*keys, _SALT], how="left")
    right_cols = [c for c in right.columns if c not in keys]
    return joined.select(*left.columns, *right_cols)


def all_not_null(*cols: str):
    """True when every named column is non-null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
