"""Column expressions over JSON payloads held as Spark variants.

Payloads are parsed once with ``try_parse_json`` (unparseable text gives
null) and then read by path.  Variant paths are case-sensitive, which matters
for vendor aliases that differ only by case (``ph`` and ``pH``).  A missing
key reads as SQL NULL, while a key present with JSON ``null`` reads as a
variant null, so presence and null-ness can be told apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def parse(col: Column | str) -> Column:
    """Parse JSON text into a variant; null when the text is not JSON."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_parse_json(c)


def path_of(key: str) -> str:
    """Variant path for a key or a dotted key chain."""
    return "$" + "".join(f"['{part}']" for part in key.split("."))


def field(v: Column, key: str) -> Column:
    """The variant at ``key``; SQL NULL when the key is absent."""
    return F.try_variant_get(v, path_of(key), "variant")


def has_key(v: Column, key: str) -> Column:
    """True when ``key`` is present, even with a JSON null value."""
    return field(v, key).isNotNull()


def type_of(v: Column, key: str) -> Column:
    """Type name of the value at ``key`` (``STRING``, ``BIGINT``, ``VOID`` ...)."""
    return F.schema_of_variant(field(v, key))


def is_json_null(v: Column, key: str) -> Column:
    return F.coalesce(F.is_variant_null(field(v, key)), F.lit(False))


def string(v: Column, key: str) -> Column:
    """Value at ``key`` as text; numbers give their JSON text, JSON null gives null."""
    return F.try_variant_get(v, path_of(key), "string")


def number(v: Column, key: str) -> Column:
    """Value at ``key`` as a double when it is a JSON number or numeric text
    (surrounding spaces allowed).

    Booleans, objects, arrays, JSON null and non-numeric text give null.
    """
    value = F.try_variant_get(v, path_of(key), "double")
    return F.when(type_of(v, key) != "BOOLEAN", value)


def first_present(v: Column, keys: list[str], reader) -> Column:
    """Read the first alias key that is present (exact, case-sensitive keys).

    The first present key wins even when its value fails the cast, so a bad
    value under a preferred alias reads as null rather than falling through.
    """
    expr = F.lit(None)
    for key in reversed(keys):
        expr = F.when(has_key(v, key), reader(v, key)).otherwise(expr)
    return expr


def any_present(v: Column, keys: list[str]) -> Column:
    cond = F.lit(False)
    for key in keys:
        cond = cond | has_key(v, key)
    return cond


def records(v: Column) -> Column:
    """Array of record variants: the elements of a JSON array, or the value itself."""
    as_array = F.try_variant_get(v, "$", "array<variant>")
    return F.when(v.isNull(), F.lit(None)).otherwise(F.coalesce(as_array, F.array(v)))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
