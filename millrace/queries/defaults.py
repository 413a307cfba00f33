"""Fixed default dates for the built-in jobs and reports, so that results are reproducible."""

from datetime import UTC, date, datetime

# Date range of the current loads, and the start time of the run for the last batch.
FIRST_DAY = date(2026, 9, 1)
LAST_DAY = date(2026, 9, 27)
DEFAULT_NOW = datetime(2026, 9, 28, 2, tzinfo=UTC)

# End dates of the weeks covered by the raw tables.
WEEK_ENDS = (date(2026, 9, 7), date(2026, 9, 14), date(2026, 9, 21))
