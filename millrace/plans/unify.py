"""Union daily Parquet batches with schema drift (added, dropped or retyped fields) into a single-schema table."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions.columns import quoted
from millrace.functions.json_values import STRICT_JSON
from millrace.operators.frames import union_all
from millrace.operators.parsing import deduplicate_field_names
from millrace.sources.parquet import read_parquet, write_partitioned
from millrace.sources.storage import require_source_outside_output

_JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def unify_batches(
    spark: SparkSession,
    batch_paths: Mapping[date, str],
    declared_schema: StructType,
    output_path: str,
) -> DataFrame:
    """Overwrite ``output_path`` with the union of all batches, partitioned by ``batch_date``.

    Columns in ``declared_schema`` are cast via their string form: strings as they are, other values as JSON. Numbers
    must be valid JSON numbers and booleans exactly ``true`` or ``false``; values that cannot be cast become null.
    Undeclared fields are preserved at any depth, and fall back to string where their type differs between batches.
    Field names are matched exactly.
    """
    for path in batch_paths.values():
        require_source_outside_output(spark, path, output_path)
    batches = {
        day: read_parquet(spark, path) for day, path in sorted(batch_paths.items())
    }
    merged_schema = _common_type(
        [batch.schema for batch in batches.values()], declared_schema
    )
    output_schema = deduplicate_field_names(
        StructType([*StructType.fromDDL("batch_date date"), *merged_schema])
    )
    aligned_dfs = [read_parquet(spark, [], output_schema)]
    for day, batch in batches.items():
        columns = {
            field.name: (F.col(quoted(field.name)), field.dataType)
            for field in batch.schema
        }
        values = zip([F.lit(day), *_cast_fields(columns, merged_schema)], output_schema)
        aligned_dfs.append(
            batch.select(
                [
                    value.cast(field.dataType).alias(field.name)
                    for value, field in values
                ]
            )
        )
    return write_partitioned(union_all(aligned_dfs), output_path, "batch_date")


def _common_type(
    types: Sequence[DataType], declared_type: DataType | None = None
) -> DataType:
    """Return ``declared_type`` if given, otherwise a lossless common type. Struct fields are merged recursively."""
    structs = [dtype for dtype in types if isinstance(dtype, StructType)]
    if (
        isinstance(declared_type, StructType)
        or declared_type is None
        and len(structs) == len(types)
    ):
        declared_fields = {field.name: field.dataType for field in declared_type or ()}
        observed_types = defaultdict(list)
        for field in (field for struct in structs for field in struct):
            observed_types[field.name].append(field.dataType)
        names = dict.fromkeys([*declared_fields, *sorted(observed_types)])
        return StructType(
            [
                StructField(
                    name, _common_type(observed_types[name], declared_fields.get(name))
                )
                for name in names
            ]
        )
    if declared_type is not None:
        return declared_type
    return types[0] if len(set(types)) == 1 else StringType()


def _cast_fields(
    columns: Mapping[str, tuple[Column, DataType]], target_schema: StructType
) -> Iterable[Column]:
    """Cast ``columns`` to the field types of ``target_schema``, filling missing fields with null."""
    null_default = (F.lit(None).cast("string"), StringType())
    return (
        _cast_value(*columns.get(field.name, null_default), field.dataType)
        for field in target_schema
    )


def _cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type == target_type:
        return value
    if isinstance(target_type, StructType):
        if not isinstance(source_type, StructType):
            # A field that mixed objects and other values within one batch was stored as a string.
            string_schema = StructType(
                [StructField(name, StringType()) for name in target_type.names]
            )
            is_object = _cast_to_string(value, source_type).startswith("{")
            parsed = F.when(
                is_object,
                F.from_json(
                    _cast_to_string(value, source_type), string_schema, STRICT_JSON
                ),
            )
            value, source_type = (
                parsed.cast(deduplicate_field_names(string_schema)),
                string_schema,
            )
        unique_names = deduplicate_field_names(source_type).names
        nested_columns = {
            field.name: (value[name], field.dataType)
            for field, name in zip(source_type, unique_names)
        }
        return F.when(
            value.isNotNull(), F.struct(*_cast_fields(nested_columns, target_type))
        )
    text = _cast_to_string(value, source_type)
    if isinstance(target_type, NumericType):
        return F.when(text.rlike(_JSON_NUMBER), text.try_cast(target_type))
    if isinstance(target_type, BooleanType):
        return F.when(text.isin("true", "false"), text == "true")
    return (
        F.from_json(text, target_type, STRICT_JSON)
        if isinstance(target_type, ArrayType | MapType)
        else text.try_cast(target_type)
    )


def _cast_to_string(value: Column, source_type: DataType) -> Column:
    return (
        F.to_json(value)
        if isinstance(source_type, StructType | ArrayType | MapType)
        else value.cast("string")
    )
