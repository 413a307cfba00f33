"""Basic customer load: upsert names and emails from each day's latest records, without cleaning or quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.feeds import CUSTOMERS
from millrace.operators.cleaning import (
    add_processed_at,
    drop_null_rows,
    require_columns,
)
from millrace.operators.dedupe import latest_per_key
from millrace.operators.profiling import RowCounter
from millrace.plans.publish import SOURCE_DATE, Merge
from millrace.plans.run_log import Run
from millrace.plans.runs import DailyLoad
from millrace.sources.jsonl import read_json_inferred
from millrace.sources.parquet import overwrite_table, write_text_partitioned
from millrace.sources.storage import require_source_outside_output
from millrace.sources.versioned import Version, VersionedTable

CONTACT_COLUMNS = ("customer_id", "name", "email")


def snapshot_customers(raw: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return the latest record per customer by ``updated_at``, preserving raw values and extra columns."""
    return (
        raw.transform(require_columns, CUSTOMERS.fields)
        .transform(drop_null_rows, [CUSTOMERS.key])
        .transform(latest_per_key, [CUSTOMERS.key], ["updated_at", "name", "email"])
        .transform(add_processed_at, now)
    )


def snapshot_customer_files(
    spark: SparkSession, source: str, output: str, now: datetime | None = None
) -> DataFrame:
    """Snapshot JSON Lines files and overwrite ``output`` with Parquet partitioned by country.

    Timestamps stay raw strings. Fails before writing if no record has a required field. Returns the written rows.
    """
    require_source_outside_output(spark, source, output)
    raw = read_json_inferred(spark, source, text_fields=CUSTOMERS.fields)
    return write_text_partitioned(snapshot_customers(raw, now), output, "country")


class ContactLoad(DailyLoad):
    """Basic daily load that upserts only names and emails. A batch is rejected only if its file is missing a field."""

    feed = CUSTOMERS
    kind = "contacts"

    def refine(self, source: str, output: str, run: Run) -> DataFrame:
        return snapshot_customer_files(self.spark, source, output, self.now)

    def publish(self, refined: DataFrame, run: Run) -> Version:
        """Overwrite staging with the daily snapshot and merge it into the curated table."""
        output_counter = RowCounter()
        staged = overwrite_table(output_counter.watch(refined), self.paths.staging)
        run.counts["kept_records"] = output_counter.rows
        contacts = staged.select(*CONTACT_COLUMNS, F.lit(run.day).alias(SOURCE_DATE))
        curated = VersionedTable(self.spark, self.paths.curated)
        return Merge(CUSTOMERS.key).apply(curated, contacts, self.kind, [run.day])
