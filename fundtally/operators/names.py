"""Fuzzy name matching by edit distance, using blocking to avoid a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    when,
    xxhash64,
)

from fundtally.functions.text import normalize_text
from fundtally.operators.joins import lookup
from fundtally.operators.rules import DEFAULT_LABEL, deduplicate_rules
from fundtally.operators.sets import union_by_name
from fundtally.scratch import materialize


def _refine_buckets(df: DataFrame, max_edits: int) -> DataFrame:
    """Split buckets on one more shared text segment, and remove that segment from ``rest``.

    A candidate's remaining text, of length ``width``, is split into ``max_edits + 1`` segments. Any name within the
    edit limit contains some segment ``i`` unchanged, with at most ``i`` edits before it and the remaining edits
    after it, so only a few offsets need checking (Li et al., "Pass-Join", 2011).
    """
    n_segments = max_edits + 1
    rest, width, segment, shift = map(col, ("rest", "width", "piece", "shift"))
    start = floor(width * segment / n_segments).cast("int")
    size = floor(width * (segment + 1) / n_segments).cast("int") - start
    offset = start + shift
    return (
        df.withColumn("piece", explode(lit(list(range(n_segments)))))
        .withColumn(
            "shift",
            explode(
                when(col("is_candidate"), lit([0])).otherwise(
                    sequence(-segment, segment)
                )
            ),
        )
        .filter(
            (F.abs(F.length(rest) - width - shift) <= max_edits - segment)
            & offset.between(0, F.length(rest) - size)
        )
        .select(
            "text",
            "is_candidate",
            xxhash64("bucket", segment, rest.substr(offset + 1, size)).alias("bucket"),
            overlay(rest, lit(""), offset + 1, size).alias("rest"),
            (width - size).alias("width"),
        )
    )


def find_fuzzy_matches(
    names: DataFrame, candidates: DataFrame, max_edits: int, split_threshold: int = 64
) -> DataFrame:
    """Return all ``name`` and ``candidate`` pairs within ``max_edits``, with their edit distance as ``edits``.

    Each input has a single string column. Strings are compared only within a bucket, and only once one side of it
    has at most ``split_threshold`` rows, so comparisons grow linearly rather than quadratically. Oversized buckets,
    such as those caused by a long common prefix, are split again on the remaining text. No matches are missed, but
    the result may contain duplicate pairs.
    """
    length = F.length("text")
    widths = explode(sequence(greatest(length - max_edits, lit(0)), length + max_edits))
    df = union_by_name(
        [
            names.toDF("text").withColumns(
                {"is_candidate": lit(False), "width": widths}
            ),
            candidates.toDF("text").withColumns(
                {"is_candidate": lit(True), "width": length}
            ),
        ]
    ).withColumns({"rest": col("text"), "bucket": col("width")})

    is_candidate = col("is_candidate")
    is_oversized = col("crowded")
    smaller_side_count = least(count_if(is_candidate), count_if(~is_candidate))
    must_split = (smaller_side_count > split_threshold) & (F.max("width") > max_edits)
    bucketed_dfs = []
    while True:
        df = _refine_buckets(df, max_edits)
        bucket_stats = df.groupBy("bucket").agg(
            smaller_side_count.alias("n"), must_split.alias("crowded")
        )
        df = materialize(
            lookup(df, bucket_stats.filter(col("n") > 0).drop("n"), ["bucket"], "inner")
        )
        bucketed_dfs.append(df.filter(~is_oversized))
        if df.filter(is_oversized).isEmpty():
            break
        df = df.filter(is_oversized).distinct()

    bucketed = union_by_name(bucketed_dfs)
    return (
        bucketed.filter(~is_candidate)
        .select("bucket", col("text").alias("name"))
        .join(
            bucketed.filter(is_candidate).select(
                "bucket", col("text").alias("candidate")
            ),
            "bucket",
        )
        .select(
            "name",
            "candidate",
            levenshtein("name", "candidate", max_edits).alias("edits"),
        )
        .filter(col("edits") >= 0)
    )


def match_rules(projects: DataFrame, rules: DataFrame, max_edits: int = 2) -> DataFrame:
    """Match each distinct project to a rule by exact name, falling back to the closest normalized name.

    Rules that match a project exactly are excluded from fuzzy matching. Ties are broken by name and then by
    label, in ascending order.
    """
    in_plan = isnotnull("in_plan")
    has_rule = isnotnull("rule_label")
    names = projects.withColumn("in_plan", lit(True)).join(
        deduplicate_rules(rules), "project", "full"
    )
    names = materialize(
        names.withColumn(
            "name", normalize_text(when(in_plan != has_rule, col("project")))
        )
    )
    unmatched_projects = names.filter(~has_rule).select("project", "name")
    unmatched_rules = (
        names.filter(~in_plan)
        .groupBy(col("name").alias("candidate"))
        .agg(
            F.min(struct(col("project").alias("matched_name"), "rule_label")).alias(
                "rule"
            )
        )
    )
    best_matches = (
        find_fuzzy_matches(
            unmatched_projects.select("name").distinct(),
            unmatched_rules.select("candidate"),
            max_edits,
        )
        .transform(lookup, unmatched_rules, ["candidate"], "inner")
        .groupBy("name")
        .agg(F.min(struct("edits", "rule.*")).alias("best"))
        .select("name", "best.*")
    )
    exact_matches = names.filter(in_plan & has_rule).withColumns(
        {"matched_name": col("project"), "edits": lit(0)}
    )
    match_kind = (
        when(isnull("matched_name"), "none")
        .when(col("matched_name") == col("project"), "exact")
        .when(col("edits") == 0, "cleaned")
        .otherwise("near")
    )
    label = coalesce("rule_label", lit(DEFAULT_LABEL)).alias("rule_label")
    match_results = union_by_name(
        [exact_matches, lookup(unmatched_projects, best_matches, ["name"])]
    )
    return match_results.select(
        "project", match_kind.alias("match_kind"), "matched_name", label, "edits"
    )
