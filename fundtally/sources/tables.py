"""Source table schemas and readers.

Each table is stored in the data directory as ``<name>.parquet``, either a single file or a directory of files.
Partition a large plan by ``entity_id``, ``snapshot_label`` and ``year_month``, and a large ledger by
``posted_month=yyyymm``, so that jobs scan only the partitions for their period.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from fundtally.functions.dates import parse_timestamp
from fundtally.operators.ledger import POSTED_MONTH_COLUMN
from fundtally.storage import HadoopPath

SCHEMAS = {
    "ledger_entries": """
        entry_id bigint, posted_at timestamp_ntz, account_code string, kind string, amount decimal(18,2),
        memo string, loaded_at timestamp_ntz""",
    "budget_facts": """
        entity_id bigint, year_month int, snapshot_label string, project string, action_name string,
        nature_code string, nature string, revenue_budget decimal(18,2), revenue_actual decimal(18,2),
        expense_budget decimal(18,2), expense_planned decimal(18,2), expense_actual_csn decimal(18,2)""",
    "cost_center_master": "company_id bigint, code string, caption string, active string, successor_code string",
    "project_rules": "project string, rule_label string",
    "anchor_overrides": "project string, anchor_unit string",
    "watched_projects": "project string",
    "ledger_feed": """
        feed_id bigint, change_type string, entry_id bigint, posted_text string, account_code string,
        kind string, amount_text string, received_at timestamp_ntz""",
    "rule_file_lines": "file_id bigint, line_no int, received_at timestamp_ntz, line_text string",
    "cube_exports": "row_id bigint, export_id bigint, headers array<string>, cells array<string>",
    "entities": "entity_id bigint, entity_name string, zone_name string",
    "budget_natures": "nature_code string, parent_code string, caption string",
    "plan_snapshots": "snapshot_label string, fiscal_year int, taken_on date",
}


def restore_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns in schema order, keeping the ledger's partition column for partition pruning."""
    declared = StructType.fromDDL(SCHEMAS[name]).names
    columns = (
        [*declared, POSTED_MONTH_COLUMN]
        if name == "ledger_entries" and POSTED_MONTH_COLUMN in df.columns
        else declared
    )
    return df if df.columns == columns else df.select(columns)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return restore_declared_columns(
        spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet"), name
    )


def cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast data from an external source, such as a database, to a source table's declared types.

    Only the columns the job uses are required. Timestamps may be strings; an unparseable value fails the job.
    """

    def cast_field(field: StructField) -> Column:
        if (
            field.dataType == TimestampNTZType()
            and df.schema[field.name].dataType == StringType()
        ):
            return parse_timestamp(field.name, strict=True)
        return col(field.name).cast(field.dataType)

    declared_fields = [
        field for field in StructType.fromDDL(SCHEMAS[name]) if field.name in df.columns
    ]
    return df.select(
        *(cast_field(field).alias(field.name) for field in declared_fields)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a file stream, processing files in order of modification time."""
    # By default, Spark silently skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    if HadoopPath(spark, path).is_file():
        # A file stream requires a directory or a glob, so use a glob that matches only this file.
        path = f"{data_dir}/{{{name}.parquet}}"
    return restore_declared_columns(reader.parquet(path), name)
