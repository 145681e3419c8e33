"""Read and normalize planning cube cell sets, whose headers are bracketed MDX names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from fundtally.functions.money import AMOUNT_TYPE, parse_amount

# Maps each internal column name to its header in the planning cube export.
CUBE_HEADERS = {
    "snapshot_label": "[PPA].[PPA com Fotografia].[Descrição de PPA com Fotografia].[MEMBER_CAPTION]",
    "project": "[Iniciativa].[Iniciativas].[Iniciativa].[MEMBER_CAPTION]",
    "action_name": "[Ação].[Ação].[Nome de Ação].[MEMBER_CAPTION]",
    "nature_code": (
        "[Natureza Orçamentária].[Código Estruturado 4 nível].[Código Estruturado 4 nível].[MEMBER_CAPTION]"
    ),
    "nature": (
        "[Natureza Orçamentária].[Descrição de Natureza 4 nível].[Descrição de Natureza 4 nível].[MEMBER_CAPTION]"
    ),
    "revenue_budget": "[Measures].[ReceitaAjustado]",
    "expense_budget": "[Measures].[DespesaAjustado]",
    "revenue_actual": "[Measures].[Executado_Receita_ano]",
}


def rename_columns(
    cell_set: DataFrame, headers: Mapping[str, str] = CUBE_HEADERS
) -> DataFrame:
    """Rename cube headers to internal column names. Missing headers are ignored and unknown columns are kept."""
    return cell_set.withColumnsRenamed(
        {header: name for name, header in headers.items()}
    )


def read_cell_set(spark: SparkSession, path: str) -> DataFrame:
    """Read a cell set from CSV as string columns with internal column names."""
    return rename_columns(spark.read.csv(path, header=True, escape='"', multiLine=True))


def to_plan_facts(cell_sets: DataFrame, entity: int, year: int) -> DataFrame:
    """Convert cell sets, with cube headers or internal column names, to plan facts for an entity and year.

    Rows are already aggregated, so the rules apply per row: revenue is kept only if it is positive and the row has a
    nature, and expense only if the row has an action. Unparseable amounts and missing columns become null.
    """
    cells = rename_columns(cell_sets)
    cells = cells.withColumns(
        {
            name: lit(None).cast("string")
            for name in CUBE_HEADERS
            if name not in cells.columns
        }
    )
    revenue_budget, revenue_actual, expense_budget = (
        (
            parse_amount(name)
            if (name, "string") in cells.dtypes
            else col(name).try_cast(AMOUNT_TYPE)
        )
        for name in ("revenue_budget", "revenue_actual", "expense_budget")
    )
    return cells.select(
        lit(entity).alias("entity_id"),
        lit(year * 100 + 1).alias("year_month"),
        *("snapshot_label", "project", "action_name", "nature_code", "nature"),
        when(isnotnull("nature") & (revenue_budget > 0), revenue_budget).alias(
            "revenue_budget"
        ),
        when(isnotnull("nature") & (revenue_actual > 0), revenue_actual).alias(
            "revenue_actual"
        ),
        when(isnotnull("action_name"), expense_budget).alias("expense_budget"),
    )


def align_cell_sets(
    exports: DataFrame, headers: Mapping[str, str] = CUBE_HEADERS
) -> DataFrame:
    """Expand the ``headers`` and ``cells`` arrays into one string column per known header, whatever their order.

    A missing header or cell yields null, and duplicate headers resolve to the first occurrence. Unknown columns are
    kept, in order, in ``other_headers`` and ``other_cells``.
    """
    known_columns = {
        name: get("cells", (array_position("headers", header) - 1).cast("int"))
        for name, header in headers.items()
    }
    unknown_pairs = F.filter(
        transform(
            "headers",
            lambda header, i: struct(
                header.alias("header"), get("cells", i).alias("cell")
            ),
        ),
        lambda pair: pair["header"].isNull() | ~pair["header"].isin(*headers.values()),
    )
    other_columns = {
        "other_headers": unknown_pairs["header"],
        "other_cells": unknown_pairs["cell"],
    }
    return exports.withColumns(known_columns | other_columns).drop("headers", "cells")
