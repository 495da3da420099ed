"""Fields of a metadata body (JSON text), telling a missing field from a JSON null.

Bodies are parsed once into a VARIANT with ``try_parse_json`` (null when the text is not JSON), so a
malformed body never fails the job. Only three fields are read: ``publisher`` and
``best_oa_location.{url_for_pdf,url}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_body(body: Column) -> Column:
    """VARIANT of the body, or null when it is not one JSON value and nothing else.

    The parsers ignore what follows a value. So the body is read as the first item of an array whose
    second one is the body's own hash: text that closes the array early, or adds an item, leaves
    another value there. A field name that stands twice in an object counts with its last value;
    only maps can read such bodies, so they take a second way, which keeps the fields that this module reads.
    """
    mark = F.xxhash64(body)
    listed = F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]"))
    items = F.try_parse_json(listed)
    return F.when(items.isNull(), _last_named(body)).when(
        F.try_variant_get(items, "$[1]", "bigint") == mark, F.try_variant_get(items, "$[0]", "variant")
    )


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _last_entries(fields: Column) -> Column:
    """Map entries with each name once, with its last value."""
    return F.filter(fields, lambda e, i: ~F.exists(F.slice(fields, i + 2, F.size(fields)), lambda x: x["key"] == e["key"]))


def _last_named(body: Column) -> Column:
    """The object that a body is in which names stand twice, at the top or one level below; else null.

    Values are typed where only top-level names repeat. Where names repeat further down, values come as
    text: objects are read once more, anything else counts as a string.
    """
    listed = F.concat(F.lit("["), body, F.lit("]"))
    texts = F.from_json(listed, "array<map<string,string>>", _STRICT)
    typed = F.from_json(listed, "array<map<string,variant>>", _STRICT)

    def value(text: Column) -> Column:
        inner = F.map_from_entries(_last_entries(F.map_entries(F.from_json(text, "map<string,variant>", _STRICT))))
        return F.coalesce(F.when(text.startswith("{"), F.to_variant_object(inner)), text.cast("variant"))

    last = F.transform(_last_entries(F.map_entries(F.get(texts, F.lit(0)))), lambda e: F.struct(e["key"], value(e["value"])))
    top = F.map_from_entries(_last_entries(F.map_entries(F.get(typed, F.lit(0)))))
    # Text that closes an array early cannot also stand as the value of an object's field.
    alone = F.from_json(F.concat(F.lit('{"a":'), body, F.lit("}")), "map<string,string>", _STRICT).isNotNull()
    one = (F.size(texts) == 1) & alone & body.rlike(r"^\s*\{")
    return F.when(one, F.coalesce(F.to_variant_object(top), F.to_variant_object(F.map_from_entries(last))))


def is_object(v: Column) -> Column:
    """True when the parsed body is a JSON object (false for arrays, scalars and unparsed text).

    A cast to the empty struct succeeds for objects only, and reads no field: cheaper than
    describing the whole body with schema_of_variant.
    """
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def field_state(v: Column, path: str) -> Column:
    """'present', 'null' (JSON null) or 'missing' for a field of an object."""
    field = F.variant_get(v, path, "variant")
    return (
        F.when(field.isNull(), F.lit("missing"))
        .when(F.is_variant_null(field), F.lit("null"))
        .otherwise(F.lit("present"))
    )


def string_field(v: Column, path: str) -> Column:
    """The field's text when it is a JSON string, else null."""
    field = F.variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(v, path, "string"))


def first_usable_url(pdf_url: Column, landing_url: Column) -> Column:
    """The PDF link, else the landing link; null and '' both fall through."""
    return F.coalesce(F.nullif(pdf_url, F.lit("")), F.nullif(landing_url, F.lit("")))
