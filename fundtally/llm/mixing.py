"""Mix overlapping sources to target weights while minimizing document repetition.

Token counts are aggregated by membership pattern, the set of sources a document belongs to. A minimum-cost flow over
those totals determines how many tokens each pattern allocates to each source. Each pattern's documents are then sorted
by a seeded hash and repeated for as many epochs as needed; the final, partial epoch selects a subset of them.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    floor,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    struct,
    to_json,
    transform,
    try_mod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundtally.llm.documents import ROW_KEY, row_key_columns, join_decisions
from fundtally.llm.quota_flow import compute_capped_shares, route_tokens
from fundtally.operators.joins import lookup
from fundtally.operators.ordered import OrderedGroups
from fundtally.scratch import materialize

# Weights by source, or a function that computes them from the source names (sorted by code point, nulls last).
SourceWeights = (
    Mapping[str | None, float]
    | Callable[[list[str | None]], Mapping[str | None, float]]
)

_PLANS_SCHEMA = "pattern string, supply bigint, demand bigint, cuts array<struct<stop: bigint, source: string>>"
_SOURCES_SCHEMA = "source string, source_size bigint, target double, routed bigint"


@dataclass(frozen=True)
class MixPlan:
    """Per-document and per-source allocations for a data mix.

    ``documents`` has one row per input row, with its row key, ``sources``, ``size`` and ``uses`` (the source each copy
    is attributed to). ``sources`` has one row per ``source``, with its ``source_size``, ``target`` and ``routed`` token
    counts. ``routed`` falls below the target only when overlapping sources compete for the same documents.
    """

    documents: DataFrame
    sources: DataFrame


def _create_dataframe(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _assign_uses(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Assign ``uses`` to each row so that every pattern meets its planned token allocation."""
    size = col("size")
    supply = col("supply")
    demand = col("demand")
    with_offsets = OrderedGroups.by_ranges(
        rows, ["pattern"], ["draw", "row"]
    ).with_running_totals(stop="size")
    remainder = try_mod(demand, supply)
    with_plans = materialize(
        lookup(with_offsets, plans, ["pattern"], "inner").withColumn(
            "fits", col("stop") <= remainder
        )
    )

    # The partial epoch includes the documents that fit, plus the one whose size is closest to the remaining gap.
    gaps = with_plans.groupBy("pattern").agg(
        (F.max(remainder) - F.sum(size * col("fits").cast("int"))).alias("gap")
    )
    error = F.abs(size - col("gap"))
    candidates = lookup(
        with_plans.where(~col("fits")), gaps, ["pattern"], "inner"
    ).where(error < col("gap"))
    best_fits = candidates.groupBy("pattern").agg(
        F.min(struct(error, "draw", "row"))["row"].alias("closer")
    )

    in_partial_epoch = (
        (col("fits") & (remainder > 0)) | (col("row") == col("closer"))
    ).cast("int")
    n_copies = zeroifnull(
        call_function("div", demand, nullifzero(supply))
    ) + zeroifnull(in_partial_epoch)

    def assign_source(_: Column, epoch: Column) -> Column:
        midpoint = least(epoch * supply + col("stop") - ceil(size / 2), demand - 1)
        return get(F.filter("cuts", lambda cut: cut["stop"] > midpoint), 0)["source"]

    uses = transform(array_repeat(lit(0), n_copies.cast("int")), assign_source)
    sources = from_json("pattern", "array<string>")
    return lookup(with_plans, best_fits, ["pattern"]).select(
        *ROW_KEY, sources.alias("sources"), "size", uses.alias("uses")
    )


def plan_mix(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: SourceWeights,
    total: int | None = None,
    max_repeats: int = 3,
    seed: int = 0,
    max_patterns: int = 200_000,
) -> MixPlan:
    """Plan how many times to use each document so that ``total`` tokens are split across sources by ``weights``.

    ``sources`` is a document's array of source names and ``size`` is its token count. ``total`` defaults to the sum of
    all sizes. Each document is used at most ``max_repeats`` times, so a target is capped at that multiple of its
    source's size and the excess is redistributed to the other sources. The result depends on the seed, but not on row
    order or partitioning. Only per-pattern totals are collected to the driver; exceeding ``max_patterns`` raises a
    ``ValueError`` rather than truncating.

    A null source name is treated as a regular source. Documents with no sources, or no weighted sources, are not used.
    Null or negative sizes count as 0. Rows with null ids and duplicate rows count as separate documents. Empty input
    produces an empty mix. Other columns are ignored.
    """
    pattern = to_json(
        array_sort(array_distinct(coalesce(sources, array()).cast("array<string>")))
    )
    doc_sizes = docs.select(
        *row_key_columns(),
        pattern.alias("pattern"),
        greatest(size.cast("bigint"), lit(0)).alias("size"),
    )
    sort_keys = {
        "draw": xxhash64(lit(seed), *ROW_KEY),
        "row": monotonically_increasing_id(),
    }
    rows = materialize(doc_sizes.withColumns(sort_keys))

    pattern_totals = sorted(
        rows.groupBy("pattern").agg(F.sum("size")).take(max_patterns + 1)
    )
    if len(pattern_totals) > max_patterns:
        raise ValueError(
            f"The documents have more than {max_patterns} combinations of sources"
        )
    patterns = {name: tuple(json.loads(name)) for name, _ in pattern_totals}
    supplies = {patterns[name]: supply for name, supply in pattern_totals}
    source_sizes: Counter[str | None] = Counter()
    for members, supply in supplies.items():
        source_sizes.update(dict.fromkeys(members, supply))

    source_names = sorted(source_sizes, key=lambda name: (name is None, name))
    caps = {name: max_repeats * source_sizes[name] for name in source_names}
    budget = sum(supplies.values()) if total is None else total
    targets = compute_capped_shares(
        weights(source_names) if callable(weights) else weights, caps, budget
    )
    flows = route_tokens(
        supplies, {name: round(targets[name]) for name in source_names}, max_repeats
    )

    plans, routed = [], Counter()
    for name, members in patterns.items():
        allocation = flows[members]
        plans.append(
            (
                name,
                supplies[members],
                sum(allocation.values()),
                list(zip(accumulate(allocation.values()), allocation)),
            )
        )
        routed.update(allocation)
    summary = [
        (name, source_sizes[name], float(targets[name]), routed[name])
        for name in source_names
    ]
    spark = docs.sparkSession
    return MixPlan(
        _assign_uses(rows, _create_dataframe(spark, plans, _PLANS_SCHEMA)),
        _create_dataframe(spark, summary, _SOURCES_SCHEMA),
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Repeat each row of ``docs`` as many times as the mix specifies, preserving all columns.

    Rows with the same id and text are indistinguishable here, so their uses are distributed as evenly as possible.
    """
    counts = mix.documents.groupBy(*ROW_KEY).agg(
        F.sum(F.size("uses")).alias("n_uses"), count("*").alias("n_rows")
    )
    selected_counts = materialize(counts.where(col("n_uses") > 0))
    n_uses, n_rows = col("n_uses"), col("n_rows")
    copies = join_decisions(docs, selected_counts, "inner").select(
        "row", floor(n_uses / n_rows).alias("n_copies")
    )
    if not (with_remainder := selected_counts.where(n_uses % n_rows > 0)).isEmpty():
        duplicates = join_decisions(docs, with_remainder, "inner").groupBy(
            *ROW_KEY, (n_uses % n_rows).alias("n_copies")
        )
        extra_copies = duplicates.agg(
            min_by("row", xxhash64(to_json("row"))).alias("row")
        )
        copies = copies.union(extra_copies.select("row", "n_copies"))
    return copies.select(inline(array_repeat("row", col("n_copies").cast("int"))))
