"""JSON text columns ("bags") of the canonical event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(fields: dict[str, Column]) -> Column:
    """A JSON object of the given fields; null values are written, not dropped."""
    if not fields:
        return F.lit("{}")
    return F.to_json(
        F.struct(*[c.alias(k) for k, c in fields.items()]), {"ignoreNullFields": "false"}
    )


def is_json_object(col: Column) -> Column:
    """True when the whole text is one JSON object.

    The parser ignores what follows the first value.  So the text is also parsed
    inside an array and inside an object: text that closes the one early leaves
    the other broken.
    """
    strict = {"allowSingleQuotes": "false"}
    in_array = F.from_json(F.concat(F.lit("["), col, F.lit("]")), "array<map<string,string>>", strict)
    in_object = F.from_json(F.concat(F.lit('{"x":'), col, F.lit("}")), "struct<x:map<string,string>>", strict)
    return F.coalesce((F.size(in_array) == 1) & F.get(in_array, F.lit(0)).isNotNull() & in_object["x"].isNotNull(), F.lit(False))


def empty_bag_to_object(col: Column) -> Column:
    """Null or empty text becomes ``{}``; other values are kept as they are."""
    return F.coalesce(F.nullif(col, F.lit("")), F.lit("{}"))


def text_fields(col: Column) -> Column:
    """A JSON object of text and null values as a map; null for any other text."""
    only_text = F.forall(F.map_values(F.from_json(col, "map<string,variant>")),
                         lambda v: v.isNull() | F.schema_of_variant(v).isin("STRING", "VOID"))
    return F.when(is_json_object(col) & only_text, F.from_json(col, "map<string,string>"))


def parsed_bag(col: str) -> Column:
    """A JSON bag in a canonical text form: keys sorted, whitespace dropped."""
    entries = F.array_sort(F.map_entries(F.from_json(col, "map<string,string>")))
    return F.coalesce(F.to_json(F.map_from_entries(entries)), F.col(col))
