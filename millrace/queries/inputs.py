"""Set up landing zones and versioned tables from a data directory as job inputs. No rows are added or changed."""

from millrace.feeds import CUSTOMERS, EVENTS
from millrace.operators.deliveries import complete_days
from millrace.plans.events import event_table
from millrace.sources.dataset import Dataset
from millrace.sources.landing import LandingZone
from millrace.sources.versioned import VersionedTable


def create_event_landing_zone(
    dataset: Dataset, root: str, with_markers: bool = False
) -> LandingZone:
    """Restore archived event lines as files under ``root``, optionally with the file listing's completion markers."""
    marker_dates = (
        complete_days(dataset["landing_files"], EVENTS) if with_markers else ()
    )
    return LandingZone(dataset.spark, root, EVENTS).restore(
        dataset["event_lines"], marker_dates
    )


def create_customer_landing_zone(dataset: Dataset, root: str) -> LandingZone:
    """Restore archived customer lines as files under ``root``."""
    return LandingZone(dataset.spark, root, CUSTOMERS).restore(
        dataset["customer_lines"]
    )


def curated_events(dataset: Dataset, root: str) -> VersionedTable:
    """Create a table under ``root`` seeded with the curated events."""
    return _seed_table(dataset, "curated_events", event_table(dataset.spark, root))


def curated_customers(dataset: Dataset, root: str) -> VersionedTable:
    """Create a table under ``root`` seeded with the curated customers."""
    return _seed_table(
        dataset, "curated_customers", VersionedTable(dataset.spark, root)
    )


def _seed_table(
    dataset: Dataset, source_name: str, table: VersionedTable
) -> VersionedTable:
    """Seed ``table``. Plain Parquet is referenced in place; a versioned source is copied, as loads keep updating it."""
    if VersionedTable(dataset.spark, dataset.path(source_name)).exists():
        table.overwrite(dataset[source_name])
    else:
        table.adopt(dataset.path(source_name), dataset.schema(source_name))
    return table
