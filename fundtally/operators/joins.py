"""Equi-joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed join partition across tasks only if both sides come directly from
a shuffle. A side that was just aggregated or joined on the same key reuses its partitioning, which silently
disables the split. That is common here, as detail rows are often joined to their totals. Each join therefore also
matches on a salted hash of its keys. No upstream step is partitioned by that hash, so both sides are shuffled and
the skew join optimization always applies.

Broadcasting is based only on measured size, either by Spark itself or by ``broadcast_if_small``.
"""

import operator
from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    equal_null,
    lit,
    octet_length,
    zeroifnull,
)

from fundtally.operators.sets import union_by_name
from fundtally.session import warn_if_hot_keys_stay_hidden

BROADCAST_LIMIT_KEY = "spark.fundtally.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized, flat-schema table fits the limit set by ``BROADCAST_LIMIT_KEY``.

    AQE only learns one side's size after the other side's shuffle has started. When that other side is wide,
    measuring up front saves the shuffle. Larger tables are returned unchanged and use a shuffle join.
    """
    max_bytes = int(
        table.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    lengths = [
        zeroifnull(octet_length(name))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    n_bytes = (
        table.agg(F.sum(sum(lengths, lit(16 + 8 * len(table.columns))))).first()[0] or 0
    )
    return broadcast(table) if n_bytes <= max_bytes else table


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    also: Column | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Null keys match only if ``match_nulls`` is set.
    ``also`` is an additional join condition.
    """
    warn_if_hot_keys_stay_hidden(rows.sparkSession)
    right_keys = {key: f"_table_{key}" for key in keys}
    equal = equal_null if match_nulls else operator.eq
    conditions = [equal(col(key), col(right_keys[key])) for key in keys]
    # Hash only keys whose types match: equal values of different types, such as int and bigint, hash differently.
    if hash_keys := [
        key for key in keys if rows.schema[key].dataType == table.schema[key].dataType
    ]:
        salt = lit(crc32(repr([rows.columns, table.columns]).encode()))
        conditions.insert(
            0, F.hash(salt, *hash_keys) == F.hash(salt, *map(right_keys.get, hash_keys))
        )
    if also is not None:
        conditions.append(also)
    return rows.join(table.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def skew_safe_left_join(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``parents`` to ``children``, where ``children`` may be skewed on the join keys.

    Spark cannot split the right side of a left join, so matched and unmatched parents are computed separately.
    """
    matched = lookup(children, parents, keys, "inner")
    # Counting keeps the query plan for children identical to the join above, so Spark computes it only once.
    child_counts = children.groupBy(*keys).count().filter(col("count") > 0)
    unmatched = lookup(parents, child_counts, keys, "anti")
    return union_by_name([unmatched, matched])
