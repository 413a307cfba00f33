"""Helpers for parsing individual JSON values more strictly than Spark's built-in parser."""

from collections.abc import Sequence
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, MapType, StringType, StructType

from millrace.functions.columns import first_match
from millrace.functions.times import epoch_to_timestamp, parse_iso_timestamp

# Spark accepts single quotes and NaN by default; neither is valid JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Sentinel key that ends the envelope. It is random so that input lines cannot spoof it.
_ENVELOPE_SENTINEL = token_hex(8)

_INTEGER = r"\A-?\d+\z"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'
STRING_PREFIX = "s"


def parse_with_envelope(line: Column, object_type: DataType) -> Column:
    """Wrap a line in a JSON envelope and parse it. Use ``unwrap_envelope`` to extract the result.

    ``from_json`` stops after the first value and ignores the rest of the line. The envelope embeds the line as a map
    entry followed by a sentinel key. Trailing content causes a syntax error, adds an entry or drops the sentinel, so a
    single parse also validates the whole line.
    """
    envelope_schema = (
        StructType()
        .add("entries", MapType(StringType(), object_type))
        .add("corrupt", StringType())
    )
    wrapped = F.concat(
        F.lit('{"entries":{"":'), line, F.lit(f',"{_ENVELOPE_SENTINEL}":null}}}}')
    )
    return F.from_json(
        wrapped,
        envelope_schema,
        {**STRICT_JSON, "columnNameOfCorruptRecord": "corrupt"},
    )


def unwrap_envelope(envelope: Column) -> Column:
    """Return the parsed object, or null if the line was not exactly one JSON value."""
    entries = envelope["entries"]
    is_valid = (
        envelope["corrupt"].isNull()
        & (F.size(entries) == 2)
        & F.map_contains_key(entries, _ENVELOPE_SENTINEL)
    )
    return F.when(is_valid, entries[""])


def parse_json_timestamp(
    text: Column, line: Column, field_names: Sequence[str]
) -> Column:
    """Parse ``text``, the value of one of ``field_names`` in ``line``, as ISO 8601 or integer epoch seconds.

    Quoted digits are not a JSON integer, but look identical once read as a string. Only lines with an integer-like
    value are reparsed to distinguish the two.
    """
    integers = [
        F.from_json(line, StructType().add(name, LongType()), STRICT_JSON)[name]
        for name in field_names
    ]
    seconds = text.try_cast("long")
    epoch_timestamp = F.when(seconds.isin(*integers), epoch_to_timestamp(seconds))
    return F.when(text.rlike(_INTEGER), epoch_timestamp).otherwise(
        parse_iso_timestamp(text)
    )


def prefix_json_strings(line: Column) -> Column:
    """Prepend ``STRING_PREFIX`` to every string in a JSON line, including field names.

    ``5`` and ``"5"`` are identical when read as strings. Prefixing makes them ``5`` and ``s5``, so
    ``prefixed_json_type`` can detect the original type, even for arbitrarily long numbers and nested values.
    """
    return F.regexp_replace(line, _STRING_TOKEN, f'"{STRING_PREFIX}$1')


def strip_string_prefix(text: Column) -> Column:
    """Remove ``STRING_PREFIX`` to restore the original string."""
    return F.substr(text, F.lit(len(STRING_PREFIX) + 1))


def prefixed_json_type(value: Column) -> Column:
    """Return the type of a value from a prefixed line: null, string, object, array, boolean, integer or fraction."""
    first_char = F.substring(value, 1, 1)
    return first_match(
        {
            "null": value.isNull(),
            "string": first_char == STRING_PREFIX,
            "object": first_char == "{",
            "array": first_char == "[",
            "boolean": first_char.isin("t", "f"),
            "integer": value.rlike(_INTEGER),
        },
        default="fraction",
    )
