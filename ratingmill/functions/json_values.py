"""Typed accessors for parsed JSON (Spark's variant type), without type coercion.

Spark's built-in casts would coerce the number 42 to the key "42" and the string "5" to a rating.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingmill.functions.ratings import is_finite

# Maps Spark variant type names to JSON type names.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "integer",
    "DECIMAL": "float",
    "DOUBLE": "float",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}


def json_type(value: Column) -> Column:
    """Return the JSON type, or null for a missing value. Integers beyond 64 bits are floats."""
    type_name = F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )
    type_map = F.str_to_map(
        F.lit(
            ",".join(
                f"{spark_name}:{json_name}"
                for spark_name, json_name in _JSON_TYPES.items()
            )
        )
    )
    return F.try_element_at(type_map, type_name)


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object without inspecting its fields. Never returns null."""
    return value.try_cast("struct<>").isNotNull()


def field(value: Column, name: str) -> Column:
    """Extract a top-level field. A missing field returns SQL NULL, as distinct from JSON null."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def as_map(value: Column) -> Column:
    """Cast a JSON object to a map of field names to values. Return null for other types."""
    return value.try_cast("map<string, variant>")


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants. Return null for other types."""
    return value.try_cast("array<variant>")


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    """Return the value if it is an integer literal that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def as_finite_number(value: Column) -> Column:
    """Return the value if it is a JSON number within the range of a double, otherwise null."""
    number = value.try_cast("double")
    is_coerced = F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(~is_coerced & is_finite(number), number)
