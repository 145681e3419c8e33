"""Read and validate the hand-edited CSV files that map projects to funding rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from fundtally.functions.columns import evaluate_once
from fundtally.operators.joins import lookup
from fundtally.operators.quarantine import STATUS_OK, filter_accepted

RULE_FILE_SCHEMA = StructType(
    [StructField("project", StringType()), StructField("rule_label", StringType())]
)

# A field is either quoted, with inner quotes doubled, or unquoted, with no comma and no leading quote.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})?\z"


def read_rules_csv(
    spark: SparkSession, path: str, allow_duplicates: bool = False
) -> DataFrame:
    """Read a finalized rules CSV: UTF-8, with a header and quotes around names that contain commas.

    A missing file or malformed line is an error. Duplicate projects are also an error unless ``allow_duplicates``
    is set, because each duplicate counts the project's budget again in the report.
    """
    options = {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        "multiLine": True,
        "mode": "FAILFAST",
    }
    rules = spark.read.schema(RULE_FILE_SCHEMA).options(**options).csv(path)
    if not allow_duplicates:
        duplicate = (
            rules.dropna(subset="project")
            .groupBy("project")
            .count()
            .filter(col("count") > 1)
            .first()
        )
        if duplicate:
            raise ValueError(
                f"Project {duplicate['project']!r} is listed {duplicate['count']} times in {path}"
            )
    return rules


def _unquote(text: Column) -> Column:
    unquoted = replace(substr(text, lit(2), length(text) - 2), lit('""'), lit('"'))
    return nullif(when(text.startswith('"'), unquoted).otherwise(text), lit(""))


def parse_rule_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines of submitted files, adding ``project``, ``rule_label`` and a validation ``status``.

    Headers and empty lines are skipped. The status is ``malformed``, ``no_project`` or ``ok``. Spark's CSV
    reader silently accepts unclosed quotes, so each line is validated against a strict regex instead.
    """
    record = col("record")
    fields = RULE_FILE_SCHEMA.fields
    raw_fields = {
        field.name: regexp_extract(record, _RECORD_PATTERN, i)
        for i, field in enumerate(fields, start=1)
    }
    status = (
        when(isnotnull("project"), STATUS_OK)
        .when(record.rlike(_RECORD_PATTERN), "no_project")
        .otherwise("malformed")
    )
    return (
        lines.filter((col("line_no") != 1) & ~col("line_text").isin("", "\r"))
        .select("*", evaluate_once(record=regexp_replace("line_text", r"\r\z", "")))
        .select("*", evaluate_once(**raw_fields))
        .withColumns(
            {
                field.name: _unquote(col(field.name)).cast(field.dataType)
                for field in fields
            }
        )
        .withColumn("status", status)
        .drop("record")
    )


def flag_repeated_projects(parsed_lines: DataFrame) -> DataFrame:
    """Add ``is_repeated`` to flag accepted lines whose project is duplicated within the same file."""
    keys = ["file_id", "project"]
    duplicates = (
        filter_accepted(parsed_lines).groupBy(keys).count().filter(col("count") > 1)
    )
    return (
        lookup(parsed_lines, duplicates, keys)
        .withColumn("is_repeated", isnotnull("count"))
        .drop("count")
    )
