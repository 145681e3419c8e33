"""Small test corpora. All texts are synthetic."""

import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundtally.llm.documents import SCHEMAS
from tests.compare import assert_matches_reference_sql

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row text_key score node group component size pattern n_words n_dropped kept_text keep_bitmap parts".split()
# Nulls, blanks, a duplicate row, one id with two texts, and Unicode lookalikes of ASCII capitals and whitespace.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "a row without an id"),
    (None, None),
    (9004, "the same row twice over"),
    (9004, "the same row twice over"),
    (9005, "one id"),
    (9005, "but another text"),
    (9006, "İ K É 😀     \x1f \x00 ß"),
    (-(2**63), "least"),
    (2**63 - 1, "GREATEST"),
]


def generate_text(rng: Random, n_words: int, max_syllables: int = 3) -> str:
    syllables = "ba ke li mo nu ra se ti vo zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, max_syllables)))
        for _ in range(n_words)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def to_arrow_table(rows: Iterable[tuple], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema_ddl: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with three partitions and extra columns that test for name collisions."""
    df = spark.createDataFrame(
        to_arrow_table(rows, schema_ddl), StructType.fromDDL(schema_ddl)
    ).repartition(3)
    return df.withColumns(
        {
            name: lit(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
            if name not in df.columns
        }
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are empty, and omitted trailing columns are null."""
    data_dir.mkdir(exist_ok=True)
    for name, schema_ddl in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema_ddl),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def assert_query_matches_sql(spark: SparkSession, query, data_dir: str) -> None:
    assert_matches_reference_sql(query(spark, data_dir), query.__name__, data_dir)
