"""Column expressions for parsing JSON.

``from_json`` returns partial results for corrupt records. That is useful for a numeric type
mismatch, but it also returns the leading fields of some truncated or malformed records. These
expressions distinguish the two cases, and only the few corrupt records are parsed a second time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    from_json,
    json_object_keys,
    map_keys,
    regexp_replace,
    schema_of_variant,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_RECORD_FIELD = "_flawed_text"


def parse_json_permissive(text: Column, schema: StructType) -> Column:
    """Parse JSON, storing the raw text in ``CORRUPT_RECORD_FIELD`` on a type or syntax error."""
    extended_schema = StructType(
        [*schema.fields, StructField(CORRUPT_RECORD_FIELD, StringType())]
    )
    return from_json(
        text, extended_schema, {"columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD}
    )


def matches_schema(parsed: Column) -> Column:
    """Check whether a ``parse_json_permissive`` result came from an object matching the schema."""
    return parsed.isNotNull() & parsed[CORRUPT_RECORD_FIELD].isNull()


def parse_json_if_well_formed(text: Column, schema: StructType) -> Column:
    """Wrap the ``parse_json_permissive`` result in an array, empty unless it is a JSON object.

    Exploding the array blocks predicate pushdown, like ``with_pushdown_barrier``.
    """

    def is_object(parsed: Column) -> Column:
        syntax_check = parse_json_permissive(parsed[CORRUPT_RECORD_FIELD], StructType())
        return matches_schema(parsed) | matches_schema(syntax_check)

    return F.filter(array(parse_json_permissive(text, schema)), is_object)


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expression in a single-row generator so that it is evaluated only once.

    Catalyst inlines a plain projection into every filter pushed below it, which would parse each
    record two or three times. Filters on a generator's output are not pushed down.
    """
    return explode(array(expression))


def json_type(value: Column) -> Column:
    """Return a variant's type name: STRING, BIGINT, DECIMAL (no exponent), DOUBLE, BOOLEAN, etc."""
    return substring_index(schema_of_variant(value), "(", 1)


def is_integer_text(text: Column) -> Column:
    """Check whether a string contains only ASCII digits, with an optional leading minus sign."""
    return text.rlike(r"\A-?[0-9]+\z")


def normalize_zero_fractions(text: Column) -> Column:
    """Rewrite ``2.000`` as ``2.0``, because variants lose precision beyond 38 digits."""
    return regexp_replace(text, r"\.00++(?![0-9])", ".0")


def lenient_bigint(value: Column) -> Column:
    """Coerce a variant such as ``"007"`` or ``7.0`` to bigint; return null for anything else."""
    text = value.try_cast("string")
    is_coercible = json_type(value).isin("STRING", "DECIMAL") & is_integer_text(text)
    return when(is_coercible, text.try_cast("bigint"))


def lenient_float(value: Column) -> Column:
    """Coerce a variant such as ``"12"`` or ``"-12.50"`` to float; return null for anything else."""
    text = value.try_cast("string")
    is_coercible = (json_type(value) == "STRING") & text.rlike(
        r"\A-?[0-9]+(\.[0-9]+)?\z"
    )
    return when(is_coercible, text.try_cast("float"))


def object_keys(text: Column) -> Column:
    """Return the field names of a well-formed JSON object.

    ``json_object_keys`` is faster, but it can't parse an unquoted NaN, so fall back to ``from_json``.
    """
    return coalesce(
        json_object_keys(text), map_keys(from_json(text, "map<string,string>"))
    )
