"""Cost centre hierarchy operations. The levels are project, action and cost centre."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence

from fundtally.functions.codes import (
    CENTER_CODE_LENGTH,
    code_length,
    path_depth,
    path_prefix,
)
from fundtally.functions.money import or_zero, total
from fundtally.operators.filters import filter_not_null
from fundtally.operators.graphs import resolve_chains
from fundtally.operators.joins import lookup

ACTIVE, CLOSED = "t", "f"


def is_active_leaf(length: int = CENTER_CODE_LENGTH) -> Column:
    """Return a predicate matching active master rows whose code has the length of a cost centre code."""
    return (col("active") == ACTIVE) & (code_length("code") == length)


def filter_active_leaves(
    master: DataFrame, length: int = CENTER_CODE_LENGTH
) -> DataFrame:
    """Filter the master table to active cost centres."""
    return master.filter(is_active_leaf(length))


def get_known_codes(master: DataFrame) -> DataFrame:
    """Return each master code as ``cost_center``, flagged ``is_live`` if it is an active leaf in any company."""
    codes = master.groupBy(col("code").alias("cost_center"))
    return codes.agg((count_if(is_active_leaf()) > 0).alias("is_live"))


def with_ancestors(leaves: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``project``, ``cost_center_l2`` and ``action_name`` from each row's ancestors in the same company.

    Inactive ancestors are included. Missing ancestors produce nulls.
    """

    def join_ancestor(df: DataFrame, depth: int, **columns: str) -> DataFrame:
        ancestors = master.filter(path_prefix("code", depth) == col("code")).select(
            "company_id",
            col("code").alias("ancestor"),
            *(col(old).alias(new) for new, old in columns.items())
        )
        df = df.withColumn("ancestor", path_prefix("code", depth))
        return lookup(df, ancestors, ["company_id", "ancestor"]).drop("ancestor")

    return join_ancestor(
        join_ancestor(leaves, 1, project="caption"),
        2,
        cost_center_l2="code",
        action_name="caption",
    )


def build_leaf_paths(master: DataFrame) -> DataFrame:
    """Return one row per company and active cost centre, with its unit, action and project."""
    return with_ancestors(filter_active_leaves(master), master).select(
        col("code").alias("cost_center"),
        "cost_center_l2",
        "action_name",
        "project",
        col("caption").alias("unit_name"),
    )


def cost_centers(master: DataFrame) -> DataFrame:
    """Return the distinct active cost centres with their unit, action and project.

    The company is dropped because the ledger has no company column. A code with different captions in two
    companies appears twice.
    """
    return build_leaf_paths(master).distinct()


def get_cost_centers_by_owner(master: DataFrame, *owner_cols: str) -> DataFrame:
    """Return the distinct cost centres per owner, keyed by ``project`` and optionally ``action_name``."""
    return (
        filter_not_null(build_leaf_paths(master), *owner_cols)
        .select(*owner_cols, "cost_center")
        .distinct()
    )


def resolve_active_successors(master: DataFrame) -> DataFrame:
    """Resolve each closed cost centre's successor chain to an ``outcome``, ``final_code`` and number of ``hops``."""
    join_keys = ["company_id", "code"]
    chains = resolve_chains(
        master, ["company_id"], "code", "successor_code", col("active") == ACTIVE
    )
    closed = master.filter(
        (col("active") == CLOSED) & (F.length("code") == CENTER_CODE_LENGTH)
    ).select(join_keys)
    return closed.join(chains, join_keys).withColumnRenamed("goal", "final_code")


def with_direct_spend(nodes: DataFrame, spend: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col`` with the amount ``spent`` directly on each master row's code, defaulting to 0."""
    spend_by_code = spend.withColumnsRenamed(
        {"cost_center": "code", "spent": output_col}
    )
    return lookup(nodes, spend_by_code, ["code"]).withColumn(
        output_col, or_zero(output_col)
    )


def roll_up_tree(nodes: DataFrame, amount_col: str, output_col: str) -> DataFrame:
    """Add ``n_descendants`` and ``output_col``, the sum of ``amount_col`` over each node and its descendants.

    Each code is a materialized path, so a single aggregation handles any depth and tolerates missing levels.
    """
    depth = path_depth("code")
    descendant_totals = (
        nodes.withColumn("level", explode(sequence(lit(1), depth)))
        .filter(col("level") < depth)
        .groupBy("company_id", path_prefix("code", col("level")).alias("code"))
        .agg(count("*").alias("n_descendants"), total(amount_col).alias(output_col))
    )
    return lookup(nodes, descendant_totals, ["company_id", "code"]).withColumns(
        {
            "n_descendants": or_zero("n_descendants"),
            output_col: col(amount_col) + or_zero(output_col),
        }
    )
