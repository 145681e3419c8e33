"""Tests for joins, group totals and ordered scans against plain Python, with a third of the rows on one hot key."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random
from statistics import median_low

import pytest
from pyspark.sql.functions import col, count, desc, lit, when, xxhash64

from fundtally.operators.groups import (
    flag_first_row,
    group_median,
    percent_of_group,
    top_n_per_group,
    with_group_totals,
)
from fundtally.operators.joins import skew_safe_left_join, lookup
from fundtally.operators.ordered import OrderedGroups
from tests.compare import executed_plan

# Lower the thresholds so Spark plans a few thousand rows the way it would plan terabytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def skewed(spark, configure):
    configure(LARGE_DATA_CONF)
    key = when(col("id") % 3 == 0, lit("hot")).otherwise(
        (col("id") % 1000).cast("string")
    )
    return spark.range(0, 30_000, numPartitions=8).select(
        "id", key.alias("key"), xxhash64("id").alias("payload")
    )


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    assert dict(lookup(df, lookup_df, ["key"]).collect()) == {
        "a": 1,
        "": None,
        None: None,
    }
    assert dict(lookup(df, lookup_df, ["key"], match_nulls=True).collect()) == {
        "a": 1,
        "": None,
        None: 2,
    }


def test_join_keys_of_different_types_match_by_value(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2)], "name string, year int")
    lookup_df = spark.createDataFrame(
        [("a", 1, True)], "name string, year bigint, found boolean"
    )
    assert dict(lookup(df, lookup_df, ["name", "year"]).drop("name").collect()) == {
        1: True,
        2: None,
    }
    assert lookup(df, lookup_df, ["year"], "semi").collect() == [("a", 1)]


@pytest.mark.parametrize("partitions", ["64", "2001"])
def test_group_totals_use_skew_join(skewed, configure, partitions):
    configure({"spark.sql.shuffle.partitions": partitions})
    totals_df = with_group_totals(skewed, ["key"], size=count("*"))
    assert {row.size for row in totals_df.collect() if row.key == "hot"} == {10_000}
    assert "skew=true" in executed_plan(totals_df)


def test_chained_lookups_on_same_key_each_use_skew_join(skewed):
    counts_df = skewed.groupBy("key").count()
    joined_df = lookup(
        lookup(skewed, counts_df.toDF("key", "a"), ["key"]),
        counts_df.toDF("key", "b"),
        ["key"],
    )
    assert len(joined_df.collect()) == 30_000
    assert executed_plan(joined_df).count("skew=true") == 2


def test_skew_safe_left_join_splits_skewed_right_partition(spark, skewed):
    parents_df = spark.createDataFrame(
        [("hot",), ("childless",), (None,)], "key string"
    )
    joined_df = skew_safe_left_join(parents_df, skewed, ["key"])
    assert Counter(row.key for row in joined_df.collect()) == {
        "hot": 10_000,
        "childless": 1,
        None: 1,
    }
    assert "skew=true" in executed_plan(joined_df)


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], [desc("id")], 2, "rank_no")
    assert sorted(
        (row.rank_no, row.id) for row in top_df.collect() if row.key == "hot"
    ) == [(1, 29_997), (2, 29_994)]
    assert "2, Partial" in executed_plan(top_df)


def test_percent_of_group_sums_to_100_unless_group_total_is_zero(spark):
    df = spark.createDataFrame(
        [("a", 100), ("a", 300), ("b", 200), ("c", 5), ("c", -5)],
        "key string, value int",
    )
    shares_df = percent_of_group(df, ["key"], "value").select("value", "percent_share")
    assert dict(shares_df.collect()) == {100: 25, 300: 75, 200: 100, 5: None, -5: None}


def test_flag_first_row_sorts_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None), (1, "b"), (1, "B"), (2, None)], "key int, name string"
    )
    first_rows_df = (
        flag_first_row(df, ["key"], ["name"]).filter("is_first").drop("is_first")
    )
    assert dict(first_rows_df.collect()) == {1: "B", 2: None}


def test_group_median_is_exact(spark):
    rng = Random(3)
    groups = {
        key: [int(rng.lognormvariate(4, key % 4)) for _ in range(key)]
        for key in [*range(1, 40), 401]
    }
    counts = [
        (key, value, n)
        for key, values in groups.items()
        for value, n in Counter(values).items()
    ]
    medians_df = group_median(
        spark.createDataFrame(counts, "key int, value long, count long"),
        ["key"],
        "value",
        2,
    )
    assert sorted(medians_df.collect()) == [
        (key, key, median_low(values)) for key, values in groups.items() if key > 1
    ]


@pytest.mark.parametrize(
    ("cut", "order"), [(OrderedGroups.by_ranges, ["id"]), (OrderedGroups.by_id, "id")]
)
def test_running_totals_and_lag_span_slice_boundaries(spark, configure, cut, order):
    configure(LARGE_DATA_CONF)
    rng = Random(5)
    ids = sorted(
        {
            rng.randint(-(2**bits), 2**bits)
            for bits in (10, 18, 34, 50, 62)
            for _ in range(300)
        }
    )
    rows = [
        (rng.choice("aabcde"), row_id, rng.choice([None, -7, 1, 20])) for row_id in ids
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, id long, amount long"
    )
    ordered_groups = cut(df, ["key"], order)
    assert (
        ordered_groups.rows.filter(col("key") == "a")
        .select(*ordered_groups.slices)
        .distinct()
        .count()
        > 3
    )

    groups = defaultdict(list)
    expected_totals = {}
    expected_previous_ids = {}
    for key, row_id, amount in rows:
        groups[key].append((row_id, amount or 0))
    for group_rows in groups.values():
        row_ids, amounts = zip(*group_rows)
        expected_totals |= zip(row_ids, accumulate(amounts))
        expected_previous_ids |= zip(row_ids, [None, *row_ids])
    assert (
        dict(
            ordered_groups.with_running_totals(total="amount")
            .select("id", "total")
            .collect()
        )
        == expected_totals
    )
    assert (
        dict(ordered_groups.with_previous_row().select("id", "previous.id").collect())
        == expected_previous_ids
    )
