"""Strict parsing of JSON documents from the paginated API."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from sirenlake.schema import string_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Randomly generated so that a collision with document content is practically impossible.
_SENTINEL = f"s{uuid.uuid4().hex}"

# Numeric literals that Spark would reformat: those with a fraction or exponent, and negative zero.
_LOSSY_NUMBER_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0"
)
_LOSSY_NUMBER_PREFILTER = r'"\s*+:\s*+(?:-?\d++[.eE]|-0)'
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+)({_LOSSY_NUMBER_PATTERN})'


def _parse_strict_json(
    document: Column, data_type: DataType, is_valid: Callable[[Column], Column]
) -> Column:
    """Parse a document as ``data_type``, returning null if it is malformed or fails ``is_valid``.

    Plain ``from_json`` accepts a single object as a one-element array, ignores trailing text and
    returns partial results for a corrupt array. Wrapping the document in an envelope makes these
    cases detectable, and a sentinel key catches documents that close the envelope early.
    """
    envelope_schema = StructType().add(
        _SENTINEL, MapType(StringType(), ArrayType(data_type))
    )
    envelope_schema.add("damage", StringType())
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"values":['),
        document,
        F.lit(f'],"{_SENTINEL}":[]}}}}'),
    )

    def unwrap(parsed: Column) -> Column:
        members = parsed[_SENTINEL]
        is_envelope_intact = (F.size(members) == 2) & members[_SENTINEL].isNotNull()
        is_well_formed = (
            is_envelope_intact
            & parsed["damage"].isNull()
            & (F.size(members["values"]) == 1)
        )
        value = F.get(members["values"], 0)
        return F.when(is_well_formed & is_valid(value), value)

    # Binding the result to a lambda variable makes Spark parse once, not once per reference.
    return F.get(
        F.transform(
            F.array(F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)), unwrap
        ),
        0,
    )


def parse_objects(document: Column, element_type: DataType) -> Column:
    """Parse a well-formed JSON array of ``element_type`` objects; return null for other input."""
    return _parse_strict_json(
        document, ArrayType(element_type), lambda items: F.forall(items, F.isnotnull)
    )


def count_objects(document: Column) -> Column:
    """Count the objects in a JSON array without materializing their values; null if invalid."""
    return F.array_size(parse_objects(document, StructType()))


def parse_records(
    document: Column, keys: Sequence[str], field_names: Sequence[str]
) -> Column:
    """Parse with :func:`parse_objects`, mapping ``keys`` to string fields named ``field_names``.

    Numbers keep their original formatting. Spark would turn ``12.50`` into ``12.5``, so such
    numbers are escaped as sentinel-prefixed strings before parsing and restored afterwards.
    """

    def parse(text: Column) -> Column:
        return parse_objects(text, string_schema(keys)).cast(
            ArrayType(string_schema(field_names))
        )

    def unescape_numbers(record: Column) -> Column:
        return F.from_json(
            F.regexp_replace(
                F.to_json(record), rf'\\"{_SENTINEL}([^\\]*)\\"|{_SENTINEL}', "$1"
            ),
            string_schema(field_names),
        )

    escaped = F.regexp_replace(
        document, _NEXT_LOSSY_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"'
    )
    lossless_records = F.when(
        document.rlike(_LOSSY_NUMBER_PREFILTER),
        F.transform(parse(escaped), unescape_numbers),
    )
    return lossless_records.otherwise(parse(document))


def error_text(body: Column) -> Column:
    """Extract the ``message`` string from a valid JSON object, falling back to the whole body."""
    error_schema = StructType().add("message", VariantType())
    error = _parse_strict_json(
        body, error_schema, lambda e: F.schema_of_variant(e["message"]) == "STRING"
    )
    return F.coalesce(error["message"].cast("string"), body)
