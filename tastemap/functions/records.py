"""Parsing, serialization and validation of JSON records."""

import math
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, FloatType, StructField, StructType

from tastemap.entities import Entity

# Randomized so that no payload can contain this field name.
_SENTINEL_FIELD = f"whole_{uuid.uuid4().hex}"


def parse_record(payload: Column, schema: StructType) -> Column:
    """Parse a UTF-8 JSON object into a struct of the record and a well-formedness flag.

    Missing or mistyped fields are null.

    Spark's parser ignores trailing content after an object, so the payload is wrapped in an outer object whose final
    sentinel field is reached only if everything before it is valid. A payload could still inject fields into the
    wrapper, so it is also copied into an array, where they are a syntax error. The copy is skipped for an object
    whose only closing brace is its last character.
    """
    text = payload.cast("string")
    is_flat = text.startswith("{") & (F.instr(text, "}") == F.length(text))
    prefix = F.when(is_flat, "{").otherwise(
        F.concat(F.lit('{"listed":['), text, F.lit("],"))
    )
    wrapped = F.concat(
        prefix,
        F.lit('"record":'),
        F.try_validate_utf8(text),
        F.lit(f',"{_SENTINEL_FIELD}":true}}'),
    )
    wrapper_schema = StructType(
        [StructField("record", schema), StructField(_SENTINEL_FIELD, BooleanType())]
    )
    return F.from_json(wrapped, wrapper_schema, {"allowSingleQuotes": "false"})


def parse_unquoted_float(payload: Column, name: str) -> Column:
    """Return the parsed float ``name``, or null if quoted. Spark rejects quoted numbers but accepts "Infinity"."""
    raw = F.try_variant_get(
        F.try_parse_json(payload.cast("string")), f"$.{name}", "variant"
    )
    is_quoted_infinity = (F.abs(name) == math.inf) & (
        F.schema_of_variant(raw) == "STRING"
    )
    return F.when(F.col(name).isNull() | is_quoted_infinity, None).otherwise(
        F.col(name)
    )


def format_record(schema: StructType) -> Column:
    """Serialize the schema's columns as a single-line JSON object, omitting nulls."""
    text = F.to_json(F.struct(*schema.names), {"ignoreNullFields": "true"})
    for name in float_fields(schema):
        # Spark quotes infinity, which would not decode as a number. Write 1e999, which overflows back to infinity.
        text = F.regexp_replace(text, f'("{name}":)"(-?)Infinity"', r"$1$2\1e999")
    return text


def float_fields(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == FloatType()]


def is_complete(entity: Entity) -> Column:
    """Check whether every required field has a value. Empty strings count as values; NaN does not."""
    return F.expr(" AND ".join(_has_value(field) for field in entity.required_schema))


def is_all_null(entity: Entity) -> Column:
    """Check whether every field is null, as is the case for an unparseable message."""
    return F.expr(" AND ".join(f"{name} IS NULL" for name in entity.schema.names))


def bad_fields(entity: Entity) -> Column:
    """Return the comma-separated names of the required fields that have no value."""
    names = (
        F.when(~F.expr(_has_value(field)), field.name)
        for field in entity.required_schema
    )
    return F.concat_ws(",", *names)


def _has_value(field: StructField) -> str:
    not_null = f"{field.name} IS NOT NULL"
    return (
        f"{not_null} AND NOT isnan({field.name})"
        if field.dataType == FloatType()
        else not_null
    )
