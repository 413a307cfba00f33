"""Finding the schema of JSON lines with the same strict parser that then reads them.

Only lines that are exactly one JSON object count, so a line that the read will drop cannot contribute a field. Every
line is examined, in one scan, and only the distinct pairs of field and kind of value leave the executors.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions.columns import first_match
from millrace.functions.json_values import (
    STRING_PREFIX,
    prefix_json_strings,
    prefixed_json_type,
)
from millrace.operators.parsing import RAW_LINE_COL, with_json_object

# Objects and arrays are typed down to this many levels inside a field. Deeper ones are kept as their JSON text.
_MAX_NESTING_DEPTH = 3

# The step of a path that leads into an array. No field has this name, because names are marked like all strings.
_ARRAY_ELEMENT_KEY = ""

_JSON_OBJECT_TYPE = MapType(StringType(), StringType())
_WIDE_INTEGER_TYPE = DecimalType(38, 0)

# The narrowest type for each mixture of kinds. Any other mixture is text.
_SCALAR_TYPES = (
    ({"boolean"}, BooleanType()),
    ({"integer"}, LongType()),
    ({"integer", "wide integer"}, _WIDE_INTEGER_TYPE),
    ({"integer", "fraction"}, DoubleType()),
)


def infer_schema(lines: DataFrame, text_fields: Sequence[str] = ()) -> StructType:
    """The schema that fits all records; empty if there are none. Field names are case-sensitive.

    Those ``text_fields`` that occur come first and are text, so that an id does not turn into a number on a day when
    all ids happen to be digits. The others follow by name. A field of mixed kinds, or always null or ``{}``, is text.
    """
    objects = with_json_object(
        lines, "fields", prefix_json_strings(F.col(RAW_LINE_COL)), _JSON_OBJECT_TYPE
    )
    entries = objects.select(F.explode("fields").alias("name", "value"))
    examined = F.when(
        ~F.col("name").isin([STRING_PREFIX + name for name in text_fields]),
        F.col("value"),
    )
    values = entries.select(F.array("name").alias("path"), examined.alias("value"))
    for level in range(1, _MAX_NESTING_DEPTH + 1):
        values = _explode_nested_values(values, level)

    root = _Shape()
    for path, kind in (
        values.select("path", _infer_value_type(F.col("value"))).distinct().collect()
    ):
        shape = root
        for step in path:
            shape = shape.members[step]
        shape.kinds.add(kind)
    found = {each.name: each for each in root.fields()}
    return StructType(
        [found.pop(name) for name in text_fields if name in found]
        + list(found.values())
    )


def _explode_nested_values(values: DataFrame, level: int) -> DataFrame:
    """Replace each object or array of that level by its members. Their paths tell what they were found in."""
    value = F.col("value")
    is_due = F.size("path") == level
    elements = F.transform(
        F.from_json(value, "array<string>"),
        lambda each: F.struct(
            F.lit(_ARRAY_ELEMENT_KEY).alias("key"), each.alias("value")
        ),
    )
    members = F.when(
        is_due & value.startswith("{"),
        F.map_entries(F.from_json(value, _JSON_OBJECT_TYPE)),
    )
    opened = values.withColumn(
        "member",
        F.explode_outer(members.when(is_due & value.startswith("["), elements)),
    )
    member = F.col("member")
    return opened.select(
        F.when(member.isNull(), F.col("path"))
        .otherwise(F.concat("path", F.array(member["key"])))
        .alias("path"),
        F.when(member.isNull(), value).otherwise(member["value"]).alias("value"),
    )


def _infer_value_type(value: Column) -> Column:
    """``marked_kind``, with integers told apart by the type that they need."""
    fits = {"integer": LongType(), "wide integer": _WIDE_INTEGER_TYPE}
    by_width = first_match(
        {name: value.try_cast(kind).isNotNull() for name, kind in fits.items()},
        default="string",
    )
    return F.when(prefixed_json_type(value) == "integer", by_width).otherwise(
        prefixed_json_type(value)
    )


@dataclass
class _Shape:
    """The kinds of value seen at one path, and the shapes one step further in."""

    kinds: set[str] = field(default_factory=set)
    members: dict[str, "_Shape"] = field(default_factory=lambda: defaultdict(_Shape))

    def fields(self) -> list[StructField]:
        names = sorted(self.members)
        return [
            StructField(
                name.removeprefix(STRING_PREFIX), self.members[name].data_type()
            )
            for name in names
        ]

    def data_type(self) -> DataType:
        kinds = (self.kinds - {"null"}) | {
            "array" if step == _ARRAY_ELEMENT_KEY else "object" for step in self.members
        }
        if kinds == {"object"} and self.members:
            return StructType(self.fields())
        if kinds == {"array"} and self.members:
            return ArrayType(self.members[_ARRAY_ELEMENT_KEY].data_type())
        return next(
            (
                fitting
                for allowed, fitting in _SCALAR_TYPES
                if kinds and kinds <= allowed
            ),
            StringType(),
        )
