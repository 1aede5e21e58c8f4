"""Extract and update JSON objects stored as strings, without a fixed schema.

Spark parses fractional numbers as doubles, which can lose precision or overflow. To preserve them, a number such as
``1.50`` is wrapped as ``[0,"1.50"]`` during parsing. The encoding is unambiguous because every number is wrapped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"-?[0-9][-+.0-9Ee]*+"
_NEXT_NUMBER_PATTERN = rf'\G((?:[^-"0-9]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER_PATTERN})'
_WRAPPED_NUMBER_PATTERN = rf'\[0,"({_NUMBER_PATTERN})"\]'


def extract_json_objects(json: Column | str, *path: str) -> Column:
    """Return each object in the array at ``path`` as a JSON string, preserving numeric literals exactly."""
    schema = (
        "".join(f"struct<{name} " for name in path) + "array<string>" + ">" * len(path)
    )
    objects = F.from_json(_wrap_numbers(json), schema)
    for name in path:
        objects = objects[name]
    return F.transform(objects, _unwrap_numbers)


def set_json_fields(json_object: Column | str, **fields: Column) -> Column:
    """Set fields on a JSON object, writing nulls explicitly. Other fields keep their name, value and JSON type."""

    def serialize_entry(entry: Column, variant: Column) -> Column:
        value = F.when(
            F.schema_of_variant(variant) == "STRING", F.to_json(variant)
        ).otherwise(entry["value"])
        serialized = F.concat(
            F.to_json(entry["key"].cast("variant")),
            F.lit(":"),
            F.coalesce(value, F.lit("null")),
        )
        return F.when(~entry["key"].isin(*fields), F.concat(serialized, F.lit(",")))

    # Parsing as string preserves each value's text but unquotes strings; parsing as variant recovers the JSON type.
    strings, variants = (
        F.from_json(_wrap_numbers(json_object), f"map<string, {dtype}>")
        for dtype in ("string", "variant")
    )
    unchanged_json = F.array_join(
        F.zip_with(F.map_entries(strings), F.map_values(variants), serialize_entry), ""
    )
    new_json = F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )
    return F.concat(
        F.lit("{"), _unwrap_numbers(unchanged_json), F.substr(new_json, F.lit(2))
    )


def _wrap_numbers(json: Column | str) -> Column:
    return F.regexp_replace(json, _NEXT_NUMBER_PATTERN, '$1[0,"$2"]')


def _unwrap_numbers(json: Column) -> Column:
    return F.regexp_replace(json, _WRAPPED_NUMBER_PATTERN, "$1")
