"""A merge-on-read aggregate table whose update cost scales with the micro-batch rather than the table.

Each micro-batch is aggregated and appended as a run of files, as in an LSM tree, and reads merge all runs. A run is
compacted with newer ones only once they reach half its size, so there are at most log2 n runs and each row is
rewritten about that many times.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.session import cached
from millrace.sources.versioned import Version, VersionedTable

Transform = Callable[[DataFrame], DataFrame]

_ROWS_PER_RUN_KEY = "rows_per_run"


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """A table of partial aggregates. ``reduce`` must give the same result on its partial results as on all rows."""

    table: VersionedTable
    reduce: Transform

    def read(self, prune: Transform | None = None) -> DataFrame:
        """Return the aggregate of all rows added so far. A single run is already aggregated and pruned."""
        version = self.table.version()
        df = self.table.read(version)
        if len(version.folders) == 1:
            return df
        return prune(self.reduce(df)) if prune else self.reduce(df)

    def prepare(self, df: DataFrame, prune: Transform | None = None) -> Version:
        """Write a new table version that includes ``df``, without publishing it.

        ``prune`` drops rows that cannot affect future results. It is applied whenever all runs are compacted into one.
        """
        base = self.table.version()
        runs = dict.fromkeys(base.folders, 0) | base.notes.get(_ROWS_PER_RUN_KEY, {})
        compacted = []
        with cached(self.reduce(df)) as new_df:
            row_count = new_df.count()
            while runs and min(runs.values()) <= 2 * row_count:
                compacted.append(min(runs, key=runs.get))
                row_count += runs.pop(compacted[-1])
            run_df = (
                self.reduce(
                    new_df.unionByName(self.table.read(base.successor(without=runs)))
                )
                if compacted
                else new_df
            )
            draft = self.table.write(
                prune(run_df) if prune and not runs else run_df,
                base,
                replacing=compacted,
            )
        (label,) = draft.folders.keys() - runs.keys()
        return draft.noting(**{_ROWS_PER_RUN_KEY: runs | {label: row_count}})
