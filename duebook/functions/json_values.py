"""Type inspection and strict parsing of JSON values stored as variants."""

from pyspark.sql import Column
from pyspark.sql.functions import schema_of_variant, try_variant_get, when

from duebook.functions.text import read_text
from duebook.schemas import Columns, to_ddl

# The type each field is extracted as before parsing. Only a JSON string casts to binary, and
# only a JSON string can match a date pattern. Numbers stay variants, which preserve their
# original numeric type.
_INTERMEDIATE_TYPES = {"string": "binary", "date": "string", "timestamp_ntz": "string"}


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object, the only JSON type that casts to a struct."""
    return try_variant_get(value, "$", "struct<any_field variant>").isNotNull()


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: null, boolean, number, string, array or object."""
    spark_type = schema_of_variant(value)
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type == "VOID", "null")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def build_struct_type(fields: Columns) -> str:
    """Return the DDL of the intermediate struct type that :func:`parse_fields` expects."""
    field_types = {
        name: _INTERMEDIATE_TYPES.get(data_type, "variant")
        for name, data_type in fields.items()
    }
    return f"struct<{to_ddl(field_types)}>"


def parse_fields(record: Column, fields: Columns) -> dict[str, Column]:
    """Parse the fields of an intermediate struct to their target types; invalid values are null.

    String fields accept only JSON strings. For other types, both quoted and unquoted values must
    match the format that :func:`~duebook.functions.text.read_text` requires; amounts are never
    rounded. Fields of type ``variant`` pass through unchanged.
    """
    return {
        name: _parse_field(record[name], data_type)
        for name, data_type in fields.items()
    }


def _parse_field(field: Column, data_type: str) -> Column:
    if data_type == "variant":
        return field
    parsed = read_text(field.cast("string"), data_type)
    if data_type in ("int", "bigint"):
        return when(schema_of_variant(field).isin("BIGINT", "STRING"), parsed)
    if data_type.startswith("decimal"):
        return when(schema_of_variant(field) != "DOUBLE", parsed)
    return parsed
