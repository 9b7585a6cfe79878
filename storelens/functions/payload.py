"""Landed JSON payloads: parsing, key presence and typed key access.

A payload is parsed once into ``map<string,string>``. The map keeps the
difference between an absent key and an explicit JSON null, which a struct
schema would lose; non-string values arrive as their JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

INTEGER_PATTERN = r"^-?[0-9]+\z"

# JSON's insignificant whitespace: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"


def parse_object(payload: Column) -> Column:
    """The payload as a map, or null when it is not exactly one JSON object.

    The parser stops after the first value, so it reads the payload as the
    only element of an array: trailing junk and a second object both fail.
    """
    body = F.trim(payload, F.lit(JSON_WHITESPACE))
    elements = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>")
    braces = F.startswith(body, F.lit("{")) & F.endswith(body, F.lit("}"))
    # The filter names ``elements`` once, so the payload is parsed once.
    single = F.get(F.filter(F.array(elements), lambda e: F.size(e) == 1), F.lit(0))
    return F.when(braces, single[0])


def has_key(m: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def key_or_default(m: Column, key: str, default) -> Column:
    """The key's value; ``default`` only when the key is absent.

    An explicit JSON null stays null, so ``coalesce`` would be wrong here.
    """
    return F.when(has_key(m, key), m[key]).otherwise(F.lit(default))


def nonempty_key(m: Column, key: str) -> Column:
    """The key's value when present, not null and not the empty string."""
    v = m[key]
    return F.when(has_key(m, key) & v.isNotNull() & (v != ""), v)


def integer_value(c: Column) -> Column:
    """A plain integer text as bigint; '12,345' or '4.5' give null."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("long"))


def number_value(c: Column) -> Column:
    """A JSON number (or numeric text) as double, else null."""
    return F.when(c.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), c.try_cast("double"))


def with_parsed(df: DataFrame, payload: str = "payload", name: str = "obj") -> DataFrame:
    """Adds ``name``, the payload parsed by :func:`parse_object`, computed once.

    The parse is produced by a one-element ``explode``. A filter on a
    generated column stays above the generator, so a later
    ``where(obj IS NOT NULL)`` or a filter on a parsed field cannot be
    pushed below it with the parse copied into the filter, which would
    parse every payload twice.
    """
    return df.select("*", F.explode(F.array(parse_object(F.col(payload)))).alias(name))
