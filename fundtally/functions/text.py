"""Normalization of manually entered names into comparable keys."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pandas_udf
from pyspark.sql.types import StringType

from fundtally.functions.columns import ColumnOrName

# Punctuation removed during normalization.
IGNORED_PUNCTUATION = ",."


def normalize_text(name: ColumnOrName) -> Column:
    """Lowercase and trim a name, and remove accents, commas and full stops. Null becomes an empty string.

    Compatibility characters are also decomposed, so ``" 3º Núcleo, Sul."`` gives ``"3o nucleo sul"``. Spark has no
    Unicode decomposition, so this is the library's only Python UDF expression: apply it to distinct names.
    """

    # Nested so that it is pickled by value and executors do not need the package installed.
    def normalize_batch(names: pd.Series) -> pd.Series:
        decomposed = names.str.lower().str.strip().str.normalize("NFKD")
        accents = filter(unicodedata.combining, set().union(*decomposed))
        return decomposed.str.translate(
            dict.fromkeys(map(ord, [*accents, *IGNORED_PUNCTUATION]))
        )

    return pandas_udf(normalize_batch, StringType())(coalesce(name, lit("")))
