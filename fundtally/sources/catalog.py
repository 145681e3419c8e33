"""Load and profile named datasets."""

import logging
import operator
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import BinaryType, StringType, StructField

from fundtally.functions.columns import quoted
from fundtally.operators.sets import create_literal_df, union_by_name
from fundtally.sources.jdbc import QueryFailed

log = logging.getLogger(__name__)

Catalog = Mapping[str, Callable[[], DataFrame]]

_BYTES_PER_FIXED_VALUE = 8


def parse_dataset_names(requested_names: str | Sequence[str]) -> list[str]:
    """Parse a list or comma-separated string into trimmed, deduplicated names."""
    names = (
        requested_names.split(",")
        if isinstance(requested_names, str)
        else requested_names
    )
    if not isinstance(names, (list, tuple)) or not all(
        isinstance(name, str) for name in names
    ):
        raise ValueError(
            f"Expected a list of names or a comma-separated string, got {requested_names!r}"
        )
    return list(dict.fromkeys(map(str.strip, names)))


def resolve_name(name: str, known_names: Collection[str]) -> str | None:
    """Look up ``name`` as given, then in lower case, then in upper case; return the first match or ``None``."""
    return next(
        (
            candidate
            for candidate in (name, name.lower(), name.upper())
            if candidate in known_names
        ),
        None,
    )


def load_datasets(
    catalog: Catalog, requested_names: str | Sequence[str]
) -> dict[str, DataFrame | None]:
    """Load datasets by name and register each as a temporary view under its requested name.

    A name that is unknown, or whose source cannot be opened, is logged and maps to ``None``; the rest still load.
    """
    datasets: dict[str, DataFrame | None] = dict.fromkeys(
        parse_dataset_names(requested_names)
    )
    for name in datasets:
        if (resolved_name := resolve_name(name, catalog)) is None:
            log.warning("There is no dataset called %r", name)
            continue
        try:
            datasets[name] = catalog[resolved_name]()
        except (AnalysisException, QueryFailed):
            log.exception("Dataset %r could not be opened", name)
        else:
            datasets[name].createOrReplaceTempView(f"`{name}`")
    return datasets


def _estimate_value_bytes(column: StructField) -> Column:
    fixed_bytes = lit(_BYTES_PER_FIXED_VALUE).cast("bigint")
    if isinstance(column.dataType, (StringType, BinaryType)):
        return fixed_bytes + coalesce(octet_length(quoted(column.name)), lit(0))
    return fixed_bytes


def profile_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per dataset with its ``n_rows``, ``n_columns`` and uncompressed ``approx_bytes``."""
    return union_by_name(
        df.agg(
            lit(name).alias("dataset_name"),
            F.count("*").alias("n_rows"),
            lit(len(df.columns)).alias("n_columns"),
            coalesce(
                F.sum(reduce(operator.add, map(_estimate_value_bytes, df.schema))),
                lit(0),
            ).alias("approx_bytes"),
        )
        for name, df in datasets.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts for each table column, plus the UTF-8 size of string columns.

    Each column is scanned separately and unioned into a long-format DataFrame with one value column per data type.
    Counts are partially aggregated before the shuffle, and all columns share that shuffle.
    """
    columns = [(name, column) for name, df in tables.items() for column in df.schema]
    data_types = dict.fromkeys(
        [StringType(), *(column.dataType for _, column in columns)]
    )
    value_columns = {
        data_type: f"slot_{index}" for index, data_type in enumerate(data_types)
    }
    values_df = union_by_name(
        tables[name].select(
            lit(index).alias("column_no"),
            quoted(column.name).alias(value_columns[column.dataType]),
        )
        for index, (name, column) in enumerate(columns)
    )
    count = col("count")
    is_null = reduce(operator.and_, map(isnull, value_columns.values()))
    stats_df = (
        values_df.groupBy(values_df.columns)
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(when(is_null, count)).alias("n_null"),
            count_if(~is_null).alias("n_distinct"),
            F.sum(count * octet_length(value_columns[StringType()])).alias(
                "text_bytes"
            ),
        )
    )
    metadata_rows = [
        (index, name, column.name, column.dataType == StringType())
        for index, (name, column) in enumerate(columns)
    ]
    metadata_schema = (
        "column_no int, table_name string, column_name string, is_text boolean"
    )
    return (
        create_literal_df(values_df.sparkSession, metadata_rows, metadata_schema)
        .join(stats_df, "column_no", "left")
        .fillna(0)
        .withColumn("text_bytes", when(col("is_text"), col("text_bytes")))
        .drop("column_no", "is_text")
    )
