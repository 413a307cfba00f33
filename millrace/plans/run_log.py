"""Audit log of what each run of a daily load read, checked and changed.

The log is stored as Parquet, with one single-row partition per load type and batch date. A rerun overwrites only its
own entry. Entries contain only counts and check results, never values from the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.operators.gate import Check, raise_on_failed_checks, run_checks
from millrace.sources.parquet import read_parquet, write_parquet
from millrace.sources.storage import Location

PUBLISHED = "published"
REFUSED = "refused"
NO_MARKER = "no_marker"

_RUN_LOG_SCHEMA = (
    "status string, reason string, counts map<string, bigint>, "
    "checks map<string, struct<observed: bigint, passed: boolean>>"
)


@dataclass
class Run:
    """Counts and check results accumulated during the run for one batch date."""

    day: date
    counts: dict[str, int] = field(default_factory=dict)
    verdicts: list[Row] = field(default_factory=list)

    def check(self, df: DataFrame, checks: Sequence[Check]) -> None:
        """Run the checks and record their results."""
        self.verdicts += run_checks(df, checks).collect()

    def gate(self, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
        """Run ``check`` and return ``df``, raising if any check in this run has failed."""
        self.check(df, checks)
        raise_on_failed_checks(self.verdicts)
        return df


def record_run(
    spark: SparkSession,
    log_path: str,
    load_name: str,
    run: Run,
    status: str,
    reason: str | None = None,
) -> None:
    """Write or overwrite the log entry for the given load and batch date."""
    checks = {
        row.check_name: {"observed": row.observed, "passed": row.passed}
        for row in run.verdicts
    }
    entry = {"status": status, "reason": reason, "counts": run.counts, "checks": checks}
    table = pa.Table.from_pylist(
        [entry], to_arrow_schema(StructType.fromDDL(_RUN_LOG_SCHEMA))
    )
    write_parquet(
        spark.createDataFrame(table),
        f"{log_path}/load={load_name}/batch_date={run.day}",
        overwrite="static",
    )


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Return ``load, batch_date, status, reason, counts, checks`` for every recorded run."""
    paths = [log_path] if Location(spark, log_path).exists() else []
    return read_parquet(
        spark,
        paths,
        StructType.fromDDL(f"load string, batch_date date, {_RUN_LOG_SCHEMA}"),
    )


def event_run_summary(entries: DataFrame) -> DataFrame:
    """Flatten the log entries of an events load into one column per metric. Skipped batches have null metrics."""
    counts = F.col("counts")
    checks = F.col("checks")
    zero_if_refused = F.when(F.col("status") == REFUSED, 0)
    metric_checks = {
        "staged_rows": "row_count",
        "null_types": "null_event_type",
        "future_times": "future_timestamp",
    }
    return entries.select(
        "batch_date",
        "status",
        *[counts[name].alias(name) for name in ("input_lines", "rejected_lines")],
        *[
            checks[check]["observed"].alias(name)
            for name, check in metric_checks.items()
        ],
        *[
            F.coalesce(counts[name], zero_if_refused).alias(name)
            for name in ("inserted_rows", "changed_rows")
        ],
        counts["curated_rows"].alias("curated_rows"),
    )
