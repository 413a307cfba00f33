"""Data quality gates that determine whether a batch can be published.

All row-level checks and the first uniqueness check share one scan and one shuffle. Each additional uniqueness check
adds another scan and shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from millrace.errors import QualityGateError
from millrace.functions.columns import all_of, total
from millrace.functions.times import timestamp_or_now
from millrace.operators.frames import union_all
from millrace.operators.periods import build_date_spine


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality check that counts either rows matching ``condition`` or duplicated ``unique_key`` values.

    The check passes if the count is zero. With ``expects_some``, the count must be positive instead.
    """

    name: str
    message: str
    condition: Column | None = None
    unique_key: tuple[str, ...] = ()
    expects_some: bool = False


def check_not_empty(message: str = "The batch has no rows") -> Check:
    """Build a check that the batch has at least one row."""
    return Check("row_count", message, condition=F.lit(True), expects_some=True)


def check_not_null(col_name: str, message: str | None = None) -> Check:
    """Build a check that the column has no nulls. Empty strings pass."""
    return Check(
        f"null_{col_name}",
        message or f"{col_name} is null on some rows",
        condition=F.col(col_name).isNull(),
    )


def check_unique(*key_cols: str, message: str | None = None) -> Check:
    """Build a check that the key is unique. Nulls compare equal, and each duplicated key is counted once."""
    return Check(
        f"duplicate_{'_'.join(key_cols)}",
        message or f"{', '.join(key_cols)} is not unique",
        unique_key=key_cols,
    )


def check_not_future(col_name: str, now: datetime | None = None) -> Check:
    """Build a check that no timestamp is later than ``now``. Null timestamps pass."""
    return Check(
        "future_timestamp",
        f"{col_name} lies in the future on some rows",
        condition=F.col(col_name) > timestamp_or_now(now),
    )


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``check_name, observed, passed, message`` and ``publishable`` (all passed)."""
    return _build_check_report(_partial_counts(df, checks, by=[]), checks, by=[])


def run_daily_checks(
    df: DataFrame,
    checks: Sequence[Check],
    date_col: str,
    expected_dates: Sequence[date] = (),
) -> DataFrame:
    """Return the ``run_checks`` report per ``date_col`` value, including ``expected_dates`` that have no rows."""
    partial_counts = [
        *_partial_counts(df, checks, by=[date_col]),
        build_date_spine(df.sparkSession, expected_dates, date_col),
    ]
    return _build_check_report(partial_counts, checks, by=[date_col])


def quality_gate(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return ``df`` unchanged if all checks pass; otherwise raise ``QualityGateError`` listing every failure."""
    raise_on_failed_checks(run_checks(df, checks).collect())
    return df


def raise_on_failed_checks(results: Sequence[Row]) -> None:
    """Raise ``QualityGateError`` listing every failure in the collected ``run_checks`` results, if there are any."""
    if failures := [row for row in results if not row.passed]:
        raise QualityGateError(
            {
                row.check_name: f"{row.message} (observed {row.observed})"
                for row in failures
            }
        )


def sql_gate(spark: SparkSession, statements: Sequence[str]) -> None:
    """Run SQL checks and raise ``QualityGateError`` unless each returns a first row with only truthy values."""
    failures = {}
    for statement in statements:
        row = spark.sql(statement).first()
        if row is None or not all(row):
            failures[statement] = (
                "gave no row"
                if row is None
                else "gave a value that is false, zero or null"
            )
    if failures:
        raise QualityGateError(failures)


def failed_checks_by_day(
    df: DataFrame,
    checks: Sequence[Check],
    date_col: str,
    expected_dates: Sequence[date] = (),
) -> dict[date, list[str]]:
    """Return the failed check names per date, oldest date first. Dates with no failures map to an empty list."""
    failures: dict[date, list[str]] = {}
    for row in run_daily_checks(df, checks, date_col, expected_dates).collect():
        failures.setdefault(row[date_col], []).extend(
            [] if row.passed else [row.check_name]
        )
    return dict(sorted(failures.items()))


def _partial_counts(
    df: DataFrame, checks: Sequence[Check], by: list[str]
) -> list[DataFrame]:
    """Return partial aggregates whose column ``_<n>`` sums, per ``by`` group, to the n-th check's observed value."""
    aliased_checks = [(f"_{index}", check) for index, check in enumerate(checks)]
    row_counts = [
        F.count_if(check.condition).alias(count_col)
        for count_col, check in aliased_checks
        if not check.unique_key
    ]
    partial_dfs = []
    for count_col, check in aliased_checks:
        if check.unique_key:
            duplicate_flag = (F.count("*") > 1).cast("long").alias(count_col)
            group_cols = dict.fromkeys([*by, *check.unique_key])
            partial_dfs.append(
                df.groupBy(*group_cols).agg(
                    duplicate_flag, *([] if partial_dfs else row_counts)
                )
            )
    return partial_dfs or [df.groupBy(*by).agg(*row_counts)]


def _build_check_report(
    partial_counts: Sequence[DataFrame], checks: Sequence[Check], by: list[str]
) -> DataFrame:
    count_cols = [f"_{index}" for index in range(len(checks))]
    observed_counts = (
        union_all(partial_counts)
        .groupBy(*by)
        .agg(*[total(name).alias(name) for name in count_cols])
    )
    pass_conditions = [
        F.col(name) > 0 if check.expects_some else F.col(name) == 0
        for name, check in zip(count_cols, checks)
    ]
    result_structs = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.col(count_col).alias("observed"),
            passed.alias("passed"),
            F.when(~passed, check.message).alias("message"),
        )
        for count_col, check, passed in zip(count_cols, checks, pass_conditions)
    ]
    return observed_counts.select(
        *by,
        F.inline(F.array(*result_structs)),
        all_of(pass_conditions).alias("publishable"),
    )
