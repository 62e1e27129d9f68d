"""Strict JSON checks built on Spark's variant parser.

``try_parse_json`` already rejects single quotes, a leading ``+``, ``NaN`` and
leading zeros, and reports each value's JSON type through
``schema_of_variant``. It does, however, stop after the first value and ignore
whatever follows. :func:`single_object` closes that gap: the text must parse as the only
element of an array. Text after the first value can end that array early only with a
``]``; a text that has one must also parse as the value of an object.

Repeated keys keep their last value once ``spark.sql.variant.allowDuplicateKeys``
is on (see :mod:`ballotlens.session`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def parse_variant(text: Column) -> Column:
    """The text as a variant, or null when it is not valid JSON."""
    return F.try_parse_json(text)


def parse_listed(text: Column) -> Column:
    """The text as the element of a variant array, or null when that is not valid JSON."""
    return parse_variant(F.concat(F.lit("["), text, F.lit("]")))


def single_object(text: Column, listed: Column | None = None) -> Column:
    """True when the text is exactly one strict JSON object, with white space around it at most.

    ``listed`` may hold its :func:`parse_listed`, which is then not parsed again; the object is its first element.
    """
    listed = parse_listed(text) if listed is None else listed
    named = parse_variant(F.concat(F.lit('{"v":'), text, F.lit("}")))
    starts = text.rlike(r"^[ \t\r\n]*\{")
    alone = F.when(listed.isNotNull(), F.variant_get(listed, "$[1]", "variant").isNull())
    return F.coalesce(starts & alone & (~text.contains("]") | named.isNotNull()), F.lit(False))


def first_element(v: Column) -> Column:
    return F.variant_get(v, "$[0]", "variant")


def json_type(v: Column) -> Column:
    """The JSON type of a variant value: OBJECT<...>, STRING, BIGINT, ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """One top-level field of a variant object (null when absent)."""
    return F.variant_get(v, f"$.{name}", "variant")


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(json_type(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False))


def is_number(v: Column) -> Column:
    t = json_type(v)
    return F.coalesce(t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def numeric_map(v: Column) -> Column:
    """Map of each top-level key whose value is a JSON number to that number as a double."""
    m = v.try_cast("map<string,variant>")
    kept = F.map_filter(m, lambda k, x: is_number(x))
    return F.transform_values(kept, lambda k, x: F.variant_get(x, "$", "double"))


def string_field(v: Column, name: str) -> Column:
    """The field when it is a JSON string, else null."""
    f = field(v, name)
    return F.when(is_string(f), F.variant_get(f, "$", "string"))
