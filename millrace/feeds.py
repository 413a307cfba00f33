"""Schemas, keys and delivery conventions for the event and customer feeds."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Empty marker file that the producer (or Spark) writes last to signal that a directory is complete.
MARKER_FILE = "_SUCCESS"


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class Feed:
    """A data feed delivered as JSON Lines files, one directory per day.

    ``awaited_file`` is the file whose presence marks a day's directory as complete. ``due_after`` is its delivery
    deadline, as an offset from the start of that day (UTC).
    """

    name: str
    key: str
    time_field: str
    schema: StructType
    awaited_file: str
    due_after: timedelta

    @property
    def fields(self) -> list[str]:
        return self.schema.fieldNames()


# event_timestamp is declared as a string because missing and unparseable timestamps are handled differently.
EVENTS = Feed(
    name="events",
    key="event_id",
    time_field="event_timestamp",
    schema=build_schema(
        event_id=StringType(), customer_id=StringType(), event_type=StringType()
    ).add("event_timestamp", StringType(), metadata={"format": "date-time"}),
    awaited_file=MARKER_FILE,
    due_after=timedelta(days=1, hours=4),
)

CUSTOMERS = Feed(
    name="customers",
    key="customer_id",
    time_field="updated_at",
    schema=build_schema(
        customer_id=StringType(),
        name=StringType(),
        email=StringType(),
        country=StringType(),
        updated_at=TimestampType(),
    ),
    awaited_file="customers.json",
    due_after=timedelta(days=1, hours=2, minutes=30),
)

# Events missing any of these cannot be attributed and are rejected. Quality checks handle a missing event_type.
REQUIRED_EVENT_FIELDS = ("event_id", "customer_id", "event_timestamp")

# The producer's naming convention for event files.
EVENT_FILE_PATTERN = r"events-[0-9]{4}\.json"
