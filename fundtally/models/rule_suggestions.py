"""Funding rule suggestions based on each project's mix of funding sources."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    from_json,
    isnull,
    length,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from fundtally.functions.money import safe_ratio, total
from fundtally.operators.filters import filter_not_null
from fundtally.operators.rules import KNOWN_LABELS
from fundtally.period import DEFAULT_PERIOD, Period
from fundtally.plans.books import JobContext
from fundtally.scratch import materialize

_HOLDOUT_MODULUS = 5


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via a JSON round trip, since Spark has no built-in function to create one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def _build_funding_mix_features(revenue: DataFrame) -> DataFrame:
    """Build ``features`` from each project's revenue shares by nature, square-rooted to upweight small sources."""
    by_nature = revenue.groupBy(
        "project", coalesce("nature_code", lit("")).alias("code")
    )
    amounts = materialize(by_nature.agg(total("revenue_budget").alias("amount")))
    indexer = StringIndexer(
        inputCol="code", outputCol="index", stringOrderType="alphabetAsc"
    ).fit(amounts)
    indexed_amounts = sort_array(
        collect_list(struct(col("index").cast("int").alias("index"), "amount"))
    )
    projects = (
        indexer.transform(amounts)
        .groupBy("project")
        .agg(indexed_amounts.alias("parts"), total("amount").alias("revenue"))
    )
    sqrt_shares = transform(
        "parts.amount", lambda amount: sqrt(safe_ratio(amount, "revenue"))
    )
    features = _sparse_vector(len(indexer.labels), col("parts.index"), sqrt_shares)
    return projects.select("project", features.alias("features"))


def _get_unambiguous_labels(rules: DataFrame) -> DataFrame:
    """Return ``known_label`` for each project with exactly one distinct rule label, provided it is valid."""
    return (
        rules.groupBy("project")
        .agg(
            F.min("rule_label").alias("known_label"),
            F.max("rule_label").alias("last_label"),
        )
        .filter(
            (col("known_label") == col("last_label"))
            & col("known_label").isin(*KNOWN_LABELS)
        )
        .drop("last_label")
    )


def _with_label_probabilities(projects: DataFrame) -> DataFrame:
    """Fit on the training set and add label probabilities as ``chances``; these are uniform if the set is empty."""
    label_index = array_position(lit(list(KNOWN_LABELS)), col("known_label")) - 1
    labelled_df = projects.withColumn("label", label_index)
    train_df = labelled_df.filter(col("data_role") == "train")
    if train_df.isEmpty():
        return projects.withColumn(
            "chances", lit([1 / len(KNOWN_LABELS)] * len(KNOWN_LABELS))
        )
    model = LogisticRegression(
        family="multinomial", regParam=0.01, maxIter=30, tol=1e-4
    ).fit(train_df)
    return model.transform(labelled_df).withColumn(
        "chances", vector_to_array("probability")
    )


def suggest_funding_rule(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Suggest a rule for every project with budgeted revenue, using logistic regression on its funding mix.

    Labelled projects whose name length is a multiple of five are held out as the ``test`` set for evaluation.
    """
    ctx = JobContext(spark, data_dir, period)
    revenue = filter_not_null(ctx.all_plans, "project").filter(
        col("revenue_budget") > 0
    )
    data_role = (
        when(isnull("known_label"), "unlabelled")
        .when(length("project") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    projects = _build_funding_mix_features(revenue).join(
        _get_unambiguous_labels(ctx.rules), "project", "left"
    )
    max_probability = array_max("chances")
    suggestion = element_at(
        lit(list(KNOWN_LABELS)), array_position("chances", max_probability).cast("int")
    )
    return _with_label_probabilities(
        materialize(projects.withColumn("data_role", data_role))
    ).select(
        "project",
        "known_label",
        "data_role",
        suggestion.alias("suggested_label"),
        F.round(max_probability, 4).alias("confidence"),
    )
