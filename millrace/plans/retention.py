"""Partition retention for date-partitioned tables."""

import logging
from datetime import date, timedelta

from millrace.sources.parquet import NULL_PARTITION
from millrace.sources.versioned import Version, VersionedTable

logger = logging.getLogger(__name__)


def apply_retention(table: VersionedTable, keep_days: int, today: date) -> Version:
    """Drop partitions dated more than ``keep_days`` before ``today``. The null partition never expires.

    This is a metadata-only operation: the new version no longer references the expired directories, which then appear
    in the table's ``unused_folders``. No version is published if nothing has expired.
    """
    current = table.version()
    if not current.partitioned:
        raise ValueError(f"{table.root.path} is not stored by day")
    cutoff_date = (today - timedelta(days=keep_days)).isoformat()
    # ISO dates sort lexicographically, except for years after 9999, which have a leading plus sign.
    date_partitions = [
        value
        for value in current.folders
        if value != NULL_PARTITION and not value.startswith("+")
    ]
    expired = [value for value in date_partitions if value < cutoff_date]
    logger.info(
        "%d days before %s expire from %s", len(expired), cutoff_date, table.root.path
    )
    return table.publish(current.successor(without=expired)) if expired else current
