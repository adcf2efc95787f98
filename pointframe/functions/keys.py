"""Key/value arrays of points: last-wins de-duplication, key ordering and escaping.

Tags and fields are carried as arrays of structs whose first member is ``key``.  Arrays,
not maps, because order matters on export and maps refuse repeated keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_key(key: Column) -> Column:
    """Sort key comparing strings by UTF-16 code units.

    Spark compares strings by UTF-8 bytes, which differs from UTF-16 order between
    supplementary characters and U+E000..U+FFFF.  Big-endian UTF-16 bytes compare exactly
    like the code units.
    """
    return F.encode(key, "UTF-16BE")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body`` (a function of one column) many times.

    A Column reused in Python is copied into the expression tree and evaluated once per
    copy; inside a lambda it is evaluated once per element.  Binding it as a lambda variable
    evaluates it once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def last_per_key(entries: Column) -> Column:
    """Keep only the last entry of each key (null keys compare equal)."""
    return let(entries, lambda arr: F.filter(
        arr,
        lambda x, i: ~F.exists(
            F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0))),
            lambda y: y["key"].eqNullSafe(x["key"]),
        ),
    ))


def sort_by_key(entries: Column) -> Column:
    """Entries sorted by key in UTF-16 code-unit order (stable for equal keys)."""
    keyed = F.transform(entries, lambda x, i: F.struct(utf16_key(x["key"]).alias("k"), i.alias("i"), x.alias("e")))
    return F.transform(F.array_sort(keyed), lambda s: s["e"])


def kv_array(entries: Column) -> Column:
    """Plain ``array<struct<key,value>>`` (drops any extra members)."""
    return F.transform(entries, lambda x: F.struct(x["key"].alias("key"), x["value"].alias("value")))


def _replace_all(text: Column, pairs) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


# Characters escaped in tag keys, tag values and field keys: a backslash before space, comma
# and '='; LF, CR and tab written as \n, \r, \t.  A backslash itself is not escaped.
_KEY_ESCAPES = [(" ", "\\ "), (",", "\\,"), ("=", "\\="), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")]
# The measurement name escapes the same characters except '='.
_MEASUREMENT_ESCAPES = [(" ", "\\ "), (",", "\\,"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")]


def escape_key(text: Column) -> Column:
    """Escape a tag key, tag value or field key for line protocol."""
    return _replace_all(text, _KEY_ESCAPES)


def escape_measurement(text: Column) -> Column:
    """Escape a measurement name for line protocol ('=' stays as it is)."""
    return _replace_all(text, _MEASUREMENT_ESCAPES)


def quote_string(text: Column) -> Column:
    """A string field value in double quotes; only backslash and '"' are escaped."""
    escaped = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def unescape_name(text: Column) -> Column:
    """Decode a line-protocol name or tag value: ``\\ ``, ``\\,``, ``\\=`` and \\n, \\r, \\t.

    Most names hold no backslash; they are passed through after a single scan.
    """
    return F.when(text.contains("\\"), _replace_all(text, [(new, old) for old, new in _KEY_ESCAPES])).otherwise(text)
