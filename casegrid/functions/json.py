"""Typed access to members of JSON text, on Spark's VARIANT type.

Messages are parsed once with ``try_parse_json``; members are then read by
name, and their JSON type is checked with ``schema_of_variant`` so that a
string is told apart from a number. Everything stays inside the JVM and
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_FRACTION_TYPES = "DECIMAL|DOUBLE|FLOAT"
_INTEGER_TEXT = r"^-?[0-9]+\z"


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def parse_value(text: Column) -> Column:
    """Text -> VARIANT when the whole text is exactly one JSON value, else null.

    ``try_parse_json`` stops after the first complete value and ignores what follows, so the text
    is parsed as the first element of an array whose second is the text's own hash. Anything after
    the value, a closing bracket too, keeps the hash from being the second element.
    """
    mark = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.try_variant_get(wrapped, "$[1]", "bigint") == mark
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def accept_repeated_names(df: DataFrame) -> DataFrame:
    """``df``, with its session set to keep the last of the members that share a name.

    Such an object is valid JSON; by default Spark's parser rejects it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_object(text: Column) -> Column:
    """Text -> VARIANT when it is one complete JSON object, else null."""
    # A single JSON value whose text starts with "{" is an object.
    return F.when(F.ltrim(text).startswith("{"), parse_value(text))


def parse_array(text: Column) -> Column:
    """Text -> ARRAY<VARIANT> when it is one complete JSON array, else null."""
    return F.when(F.ltrim(text).startswith("["),
                  F.try_variant_get(parse_value(text), "$", "array<variant>"))


def member(obj: Column, name: str) -> Column:
    """One member of a VARIANT object as VARIANT; SQL null when absent."""
    return F.try_variant_get(obj, _path(name), "variant")


def is_object(value: Column) -> Column:
    """True when a VARIANT is a JSON object (checked without walking its contents)."""
    return F.coalesce(F.try_variant_get(value, "$", "map<string,variant>").isNotNull(),
                      F.lit(False))


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT: STRING, BIGINT, DECIMAL(..), VOID for null..."""
    return F.schema_of_variant(value)


def is_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == F.lit("STRING"), F.lit(False))


def as_string(value: Column) -> Column:
    """The member when it is a JSON string, else null."""
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def as_text(value: Column) -> Column:
    """The member as text whatever its JSON type; null when absent or null."""
    return F.when(json_type(value) != F.lit("VOID"),
                  F.try_variant_get(value, "$", "string"))


def is_integer(value: Column) -> Column:
    """True for a JSON integer or a string holding one (a quoted integer)."""
    kind = json_type(value)
    text = F.try_variant_get(value, "$", "string")
    return F.coalesce(
        kind.isin(_INTEGER_TYPES)
        | ((kind == F.lit("STRING")) & text.rlike(_INTEGER_TEXT)
           & F.try_variant_get(value, "$", "bigint").isNotNull()),
        F.lit(False))


def as_integer(value: Column) -> Column:
    """The integer value of a JSON integer or quoted integer, else null."""
    return F.when(is_integer(value), F.try_variant_get(value, "$", "bigint"))


def members_as_text(obj: Column, names: list[str]) -> Column:
    """Several members at once, each as its JSON text (strings unquoted), in a struct.

    One cast of the object replaces a lookup per member. The struct is null
    when the VARIANT is not an object; an absent or null member is null, and
    so is a number written with a fraction or exponent, whose text would
    lose that (``12.0`` gives ``12``). Only objects that hold such a number
    are read member by member.
    """
    fields = ", ".join(f"`{n}`: string" for n in names)
    text = F.try_variant_get(obj, "$", f"struct<{fields}>")
    exact = F.struct(*[F.when(~json_type(member(obj, n)).rlike(_FRACTION_TYPES), text[n]).alias(n) for n in names])
    return F.when(json_type(obj).rlike(_FRACTION_TYPES), exact).otherwise(text)


def count_from_text(text: Column) -> Column:
    """A counter from a member's text: a JSON integer or quoted integer, else 0.

    Numbers and strings give the same text, so ``12`` and ``"12"`` both
    count, while ``12.5``, ``true`` or an overflowing integer read as 0.
    """
    value = F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))
    return F.coalesce(value, F.lit(0).cast("bigint"))


def as_count(value: Column) -> Column:
    """A counter: its integer value, 0 when absent, null or not an integer."""
    return F.coalesce(as_integer(value), F.lit(0).cast("bigint"))


def computed_once(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Select ``columns`` so that each is evaluated once per row.

    A later filter on a decoded column would otherwise be pushed below the
    projection with the decoding expressions copied into the predicate,
    parsing every message again (filters get no common-subexpression
    elimination). Columns produced by a generator cannot be pushed
    through, so the row is emitted by ``inline`` of a one-element array.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
