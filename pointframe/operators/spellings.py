"""Finding spellings of one name that differ only in case, white space or accents."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# characters with the Unicode property White_Space
_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_spelling(name: str) -> str:
    """A name in lower case, without accents and with single spaces between its words."""
    letters = (c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c) != "Mn")
    return _SPACE.sub(" ", "".join(letters)).strip(" ")


def chosen_spellings(names: DataFrame, column: str) -> DataFrame:
    """Every distinct non-null spelling with its ``rows`` and the ``chosen`` one of its name.

    The commonest spelling is chosen; among equals, the first by code point.  Rows are counted
    first, so that only distinct spellings are compared.
    """
    @F.pandas_udf("string")
    def plain(values: pd.Series) -> pd.Series:
        return values.map(plain_spelling)

    counts = (names.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("_plain", plain(column)).checkpoint(eager=True))
    best = counts.groupBy("_plain").agg(F.min(F.struct(-F.col("rows"), F.col(column).alias("chosen")))["chosen"].alias("chosen"))
    return counts.join(best, "_plain").select(column, "chosen", "rows")
