"""Small helpers for naming, computing and ordering columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, isnull, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def month_column_name(name: str, month: int) -> str:
    """Return the column name for a measure in a wide table pivoted by month."""
    return f"{month}_{name}"


def evaluate_once(**columns: Column) -> Column:
    """Return a generator that adds the named columns to each row without re-evaluating expensive expressions.

    The optimizer inlines projected expressions into every downstream filter that references them, but not generators.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def sort_key(*names: str) -> Column:
    """Build a struct that sorts by the named columns, ascending with nulls last.

    Its minimum is a group's first row. Unlike a ranking window, ``min`` is partially aggregated before the shuffle.
    The struct fields keep the original column names.
    """
    return struct(
        *(field for name in names for field in (isnull(name).alias(f"no_{name}"), name))
    )
