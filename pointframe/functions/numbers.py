"""Number text of line protocol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _plain(sci: Column) -> Column:
    """Scientific text with an upper-case E (1.5E-7, 2.0853372095117043E+18) as a plain decimal."""
    mantissa = F.substring_index(sci, "E", 1)
    exp = F.substring_index(sci, "E", -1).cast("int")
    raw = F.regexp_replace(F.translate(mantissa, "-.", ""), "0+$", "")
    digits = F.when(raw == "", F.lit("0")).otherwise(raw)
    n = F.length(digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), F.greatest(exp - n + 1, F.lit(0))), F.lit(".0"))
    split = F.concat(F.substring(digits, 1, exp + 1), F.lit("."), F.substr(digits, exp + 2))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    sign = F.when(F.startswith(mantissa, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.when(exp >= n - 1, whole).when(exp >= 0, split).otherwise(small))


def _shortest(x: Column) -> Column:
    """Scientific text of the fewest digits, 15 to 17, that read back to ``x``."""
    tries = [F.format_string(f"%.{digits - 1}E", x) for digits in (15, 16, 17)]
    return F.coalesce(*[F.when(t.cast("double") == x, t) for t in tries[:-1]], tries[-1])


def _may_be_long(text: Column) -> Column:
    """True for texts that may not be the shortest: 17 digits, or 16 with an exponent."""
    digits = F.length(F.regexp_replace(F.substring_index(text, "E", 1), "^[-0.]+|[^0-9]", ""))
    return (F.length(text) > 17) & (digits >= F.when(text.contains("E"), 16).otherwise(17))


def with_float_text(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add ``out`` = :func:`float_text` of ``source`` for each item of ``columns``.

    Done in separate projections so each intermediate text is computed once and the
    generated code stays small when many columns are formatted at once.
    """
    df = df.withColumns({f"_ft_{o}": F.col(src).cast("string") for o, src in columns.items()})
    df = df.withColumns({f"_fs_{o}": _may_be_long(F.col(f"_ft_{o}")) for o in columns})
    df = df.withColumns({f"_fd_{o}": F.when(F.col(f"_fs_{o}"), _shortest(F.col(src)))
                         .otherwise(F.col(f"_ft_{o}")) for o, src in columns.items()})
    df = df.withColumns({o: F.when(F.col(src).isNull(), None)
                         .when(F.col(f"_fd_{o}").contains("E"), _plain(F.col(f"_fd_{o}")))
                         .otherwise(F.col(f"_fd_{o}")) for o, src in columns.items()})
    return df.drop(*[f"_{k}_{o}" for o in columns for k in ("ft", "fs", "fd")])


def float_text(x: Column) -> Column:
    """A finite double as a plain decimal: no exponent or grouping, the shortest digits that
    read back to the same value, at least one fraction digit (2.0, 10000000.0, 0.00000015).

    The JVM's own text is used unless it is long; it is then not always the shortest, so fewer
    digits are tried.
    """
    text = x.cast("string")
    digits = F.when(_may_be_long(text), _shortest(x)).otherwise(text)
    return F.when(x.isNull(), None).when(digits.contains("E"), _plain(digits)).otherwise(digits)


def is_finite(x: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
