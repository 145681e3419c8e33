"""Column expressions for cost centre and account codes.

A cost centre code is a dotted path, ``project.action.centre``. An account code is a nature code and a
cost centre code separated by a dot.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, left, lit, replace, right, rtrim, when

from fundtally.functions.columns import ColumnOrName, as_column

CENTER_CODE_LENGTH = 16
NATURE_CODE_LENGTH = 8


def path_prefix(code: ColumnOrName, depth: int | Column) -> Column:
    """Return the first ``depth`` segments of a dotted code, or the whole code if it has fewer."""
    return call_function("substring_index", as_column(code), lit("."), lit(depth))


def path_depth(code: ColumnOrName) -> Column:
    """Return the number of segments in a dotted code."""
    return F.length(code) - F.length(replace(code, lit("."))) + 1


def parent_path(code: ColumnOrName) -> Column:
    """Return the substring before the last dot, or null if the code has no dot."""
    return when(as_column(code).contains("."), path_prefix(code, path_depth(code) - 1))


def code_length(code: ColumnOrName) -> Column:
    """Return the length of a code, excluding trailing spaces."""
    return F.length(rtrim(code))


def code_suffix(code: ColumnOrName, length: int = CENTER_CODE_LENGTH) -> Column:
    """Return up to ``length`` trailing characters of a code. The default extracts an account's cost centre."""
    return right(code, lit(length))


def extract_nature_code(account_code: ColumnOrName) -> Column:
    """Return the nature code prefix of an account code, or null if the account code is too short."""
    return when(
        F.length(account_code) >= NATURE_CODE_LENGTH,
        left(account_code, lit(NATURE_CODE_LENGTH)),
    )
