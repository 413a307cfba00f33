"""Parse JSON lines into typed columns. Malformed lines never fail the job."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from millrace.functions.columns import quoted
from millrace.functions.json_values import (
    STRICT_JSON,
    parse_json_timestamp,
    parse_with_envelope,
    unwrap_envelope,
)
from millrace.operators.frames import with_column_computed_once

RAW_LINE_COL = "raw_line"
IS_OBJECT_COL = "is_object"
UNREADABLE_COL = "unreadable"


def is_blank_line() -> Column:
    """Return a condition matching lines that are empty or contain only spaces and tabs."""
    return F.ltrim(RAW_LINE_COL, F.lit(" \t")) == ""


def with_json_object(
    lines_df: DataFrame, output_col: str, json_text: Column, object_type: DataType
) -> DataFrame:
    """Add ``json_text`` parsed as a struct or map, or null where it is not exactly one JSON object."""
    parsed_df = lines_df.withColumn(
        "_envelope", parse_with_envelope(json_text, object_type)
    )
    return with_column_computed_once(
        parsed_df, output_col, unwrap_envelope(F.col("_envelope"))
    ).drop("_envelope")


def parse_lines(
    lines_df: DataFrame, schema: StructType, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Add one column per field of ``schema``, plus two parse status columns, to every row of ``lines_df``.

    Field names are case-sensitive, and a duplicate field takes its last value. A string field receives non-string
    values as JSON text. A value that cannot be cast becomes null and is flagged in the ``unreadable`` struct, without
    affecting other fields. If ``is_object`` is false, the line is not a single JSON object and all its fields are null.

    ``aliases`` maps incorrect field names used by a producer to the corresponding schema fields.
    """
    parsed_df, raw_cols, typed_cols = _parse_fields(lines_df, schema, aliases or {})
    cast_failures = [
        (raw_cols[name].isNotNull() & typed_cols[name].isNull()).alias(name)
        for name in typed_cols
    ]
    return parsed_df.select(
        *lines_df.columns,
        *[value.alias(name) for name, value in typed_cols.items()],
        F.col("_record").isNotNull().alias(IS_OBJECT_COL),
        F.struct(*cast_failures).alias(UNREADABLE_COL),
    )


def parse_objects(
    lines_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` columns and typed fields for each line that is a single JSON object."""
    parsed_df, _, typed_cols = _parse_fields(lines_df, schema, aliases={})
    objects_df = parsed_df.filter(F.col("_record").isNotNull())
    return objects_df.select(
        *keep, *[value.alias(name) for name, value in typed_cols.items()]
    )


def parse_records(
    lines_df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse like ``parse_objects``, but keep malformed lines as records with null fields. Blank lines are dropped."""
    return parse_lines(lines_df.filter(~is_blank_line()), schema).select(
        *keep, *map(quoted, schema.names)
    )


def _parse_fields(
    lines_df: DataFrame, schema: StructType, aliases: Mapping[str, str]
) -> tuple[DataFrame, dict[str, Column], dict[str, Column]]:
    """Parse fields as strings, which accept any JSON value. Return the DataFrame and the raw and typed columns."""
    field_mapping = {**{name: name for name in schema.names}, **aliases}
    # Extract fields by position, because Spark would confuse names that differ only in case.
    positional_names = {
        name: f"_{position}" for position, name in enumerate(field_mapping)
    }
    record = F.col("_record")
    parsed_df = with_json_object(
        lines_df, "_record", F.col(RAW_LINE_COL), _string_schema(positional_names)
    )
    raw_cols, typed_cols = {}, {}
    for field, output_field in zip(schema, deduplicate_field_names(schema)):
        source_names = [
            source for source, target in field_mapping.items() if target == field.name
        ]
        raw_cols[output_field.name] = F.coalesce(
            *[record[positional_names[name]] for name in source_names]
        )
        typed_cols[output_field.name] = _cast_field(
            raw_cols[output_field.name], field.dataType, source_names
        )
    return (
        parsed_df.withColumn(
            "_record", record.cast(_string_schema(positional_names.values()))
        ),
        raw_cols,
        typed_cols,
    )


def _string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _cast_field(
    raw_value: Column, data_type: DataType, source_names: Sequence[str]
) -> Column:
    if data_type == StringType():
        return raw_value
    if data_type == TimestampType():
        return parse_json_timestamp(raw_value, F.col(RAW_LINE_COL), source_names)
    if isinstance(data_type, StructType | ArrayType | MapType):
        return F.from_json(raw_value, data_type, STRICT_JSON).cast(
            deduplicate_field_names(data_type)
        )
    return raw_value.try_cast(data_type)


def deduplicate_field_names(data_type: DataType) -> DataType:
    """Append underscores to field names that differ from an earlier one only in case, since tables reject them."""
    if isinstance(data_type, ArrayType):
        return ArrayType(deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    fields: dict[str, StructField] = {}
    for field in data_type:
        name = field.name
        while name.casefold() in fields:
            name += "_"
        fields[name.casefold()] = StructField(
            name, deduplicate_field_names(field.dataType)
        )
    return StructType(list(fields.values()))
