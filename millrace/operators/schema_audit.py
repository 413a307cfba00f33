"""Schema inference, drift detection and validation for raw JSON lines.

Every line is scanned, without sampling. Field names are case-sensitive, and a duplicate field takes its last value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from millrace.errors import MissingColumnsError
from millrace.functions.columns import total
from millrace.functions.json_values import (
    STRING_PREFIX,
    prefix_json_strings,
    prefixed_json_type,
    strip_string_prefix,
)
from millrace.functions.times import parse_iso_timestamp
from millrace.operators.parsing import RAW_LINE_COL, with_json_object

_JSON_MAP_TYPE = MapType(StringType(), StringType())


def count_field_kinds(lines_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``line_count`` for each top-level ``field_name`` and value type (``kind``), per ``by`` group."""
    parsed_df = with_json_object(
        lines_df, "fields", prefix_json_strings(F.col(RAW_LINE_COL)), _JSON_MAP_TYPE
    )
    names = F.map_keys("fields")
    reversed_if_duplicated = F.when(
        F.size(F.array_distinct(names)) < F.size(names), F.reverse(names)
    )
    entries_df = parsed_df.select(
        *by, "fields", reversed_if_duplicated.alias("from_end")
    ).select(
        *by, "from_end", F.posexplode_outer("fields").alias("position", "name", "value")
    )
    is_last_occurrence = F.array_position("from_end", F.col("name")) == F.size(
        "from_end"
    ) - F.col("position")
    return (
        entries_df.filter(
            F.col("name").isNotNull()
            & (F.col("from_end").isNull() | is_last_occurrence)
        )
        .groupBy(
            *by,
            strip_string_prefix(F.col("name")).alias("field_name"),
            prefixed_json_type(F.col("value")).alias("kind"),
        )
        .agg(F.count("*").alias("line_count"))
    )


def infer_field_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest ``field_type`` for each field, and count the lines where it is present and where it is null.

    Integers mixed with fractions widen to ``number``. Other mixed types and all-null fields fall back to ``string``.
    """
    is_null = F.col("kind") == "null"
    single_kind, single_json_kind = (
        _single_value_or_null(F.when(~is_null, kind))
        for kind in (F.col("kind"), _json_kind())
    )
    field_type = F.coalesce(
        F.when(single_kind == "integer", single_kind), single_json_kind, F.lit("string")
    )
    return (
        count_field_kinds(lines_df)
        .groupBy("field_name")
        .agg(
            field_type.alias("field_type"),
            total("line_count").alias("present_lines"),
            total("line_count", is_null).alias("null_lines"),
        )
    )


def schema_drift(lines_df: DataFrame, date_col: str) -> DataFrame:
    """Return the (field, JSON type) pairs that ``appeared`` or ``vanished`` since the previous date with data."""
    date_window = Window.orderBy(date_col)
    dates_df = lines_df.select(date_col).distinct()
    dates_df = dates_df.withColumns(
        {
            "before": F.lag(date_col).over(date_window),
            "after": F.lead(date_col).over(date_window),
        }
    )

    def build_change(
        current_date_col: str, previous_date_col: str, change_type: str
    ) -> Column:
        dates = F.col(current_date_col).alias(date_col), F.col(previous_date_col).alias(
            "previous_date"
        )
        return F.struct(*dates, F.lit(change_type).alias("change_type"))

    # Each pair emits "appeared" for its date and "vanished" for the next. These cancel out if both dates have the pair.
    candidate_changes_df = (
        count_field_kinds(lines_df, [date_col])
        .filter(F.col("kind") != "null")
        .join(dates_df, date_col)
        .select(
            F.inline(
                F.array(
                    build_change(date_col, "before", "appeared"),
                    build_change("after", date_col, "vanished"),
                )
            ),
            "field_name",
            _json_kind().alias("json_kind"),
            "line_count",
        )
    )
    return (
        candidate_changes_df.dropna(subset=[date_col, "previous_date"])
        .groupBy(date_col, "field_name", "json_kind", "previous_date")
        .agg(
            _single_value_or_null(F.col("change_type")).alias("change_type"),
            total("line_count").alias("line_count"),
        )
        .filter(F.col("change_type").isNotNull())
    )


def check_required_fields(
    lines_df: DataFrame, required_fields: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count ``records`` per ``by`` group and list required fields absent from all of them. Null counts as present."""
    parsed_df = with_json_object(
        lines_df, "fields", F.col(RAW_LINE_COL), _JSON_MAP_TYPE
    )
    missing = [
        F.when(F.count_if(F.map_contains_key("fields", name)) == 0, name)
        for name in sorted(required_fields)
    ]
    return (
        parsed_df.groupBy(*by)
        .agg(
            F.count("fields").alias("records"),
            F.concat_ws(",", *missing).alias("missing_fields"),
        )
        .withColumn("passed", F.col("missing_fields") == "")
    )


def require_fields(lines_df: DataFrame, required_fields: Sequence[str]) -> None:
    """Raise if a required field is absent from every line, which reading with an explicit schema would hide."""
    if required_fields and (
        missing := check_required_fields(lines_df, required_fields, by=[])
        .first()
        .missing_fields
    ):
        raise MissingColumnsError(missing.split(","))


def check_schema(
    lines_df: DataFrame, schema: StructType, by: Sequence[str]
) -> DataFrame:
    """Count non-null values and type mismatches (``misfits``) per ``by`` group and schema field.

    A string must be a JSON string, and a timestamp an ISO 8601 string or an integer. A string field whose metadata sets
    ``format`` to ``date-time`` must be ISO 8601. Any other value must be unquoted and castable to its declared type.
    """
    prefixed_schema = StructType(
        [StructField(STRING_PREFIX + field.name, StringType()) for field in schema]
    )
    parsed_df = with_json_object(
        lines_df, "record", prefix_json_strings(F.col(RAW_LINE_COL)), prefixed_schema
    )
    counts = []
    for field in schema:
        value = F.col("record")[STRING_PREFIX + field.name]
        is_mismatch = value.isNotNull() & ~_matches_type(
            value, field.dataType, field.metadata.get("format")
        )
        counts.append(
            F.struct(
                F.lit(field.name).alias("field_name"),
                F.count(value).alias("value_count"),
                F.count_if(is_mismatch).alias("misfits"),
            )
        )
    report_df = (
        parsed_df.groupBy(*by)
        .agg(F.array(*counts).alias("counts"))
        .select(*by, F.inline("counts"))
    )
    return report_df.withColumn("passed", F.col("misfits") == 0)


def _matches_type(
    value: Column, data_type: DataType, string_format: str | None
) -> Column:
    is_string = value.startswith(STRING_PREFIX)
    is_iso_timestamp = (
        is_string & parse_iso_timestamp(strip_string_prefix(value)).isNotNull()
    )
    if data_type == TimestampType():
        return is_iso_timestamp | (prefixed_json_type(value) == "integer")
    if data_type == StringType():
        return is_iso_timestamp if string_format == "date-time" else is_string
    return ~is_string & value.try_cast(data_type).isNotNull()


def _json_kind() -> Column:
    return F.when(F.col("kind").isin("integer", "fraction"), "number").otherwise(
        F.col("kind")
    )


def _single_value_or_null(column: Column) -> Column:
    """Return a group's only distinct non-null value, or null if it has several or none."""
    return F.when(F.min(column) == F.max(column), F.min(column))
