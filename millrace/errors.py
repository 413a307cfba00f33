"""Exceptions for expected load failures, as opposed to cluster failures."""

from collections.abc import Iterable, Mapping


class LoadError(ValueError):
    """The input data cannot be loaded. Retrying will not help until the input changes."""


class InputNotReadyError(LoadError):
    """The delivery's completion marker file has not arrived."""


class EmptyDatasetError(LoadError):
    """A dataset that must contain rows is empty."""


class MissingColumnsError(LoadError):
    """Required columns are missing from the input."""

    def __init__(self, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(f"Input lacks required columns: {', '.join(self.missing)}")


class ColumnTypeError(LoadError):
    """Input column types do not match the schema of the merge target."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(
            f"Input and table differ in the type of: {', '.join(self.columns)}"
        )


class QualityGateError(LoadError):
    """At least one quality check failed; ``failures`` maps each failed check to its message."""

    def __init__(self, failures: Mapping[str, str]):
        self.failures = dict(failures)
        super().__init__(
            "; ".join(f"{name}: {message}" for name, message in self.failures.items())
        )


class PublishConflictError(RuntimeError):
    """A concurrent writer committed to the table while this writer was preparing its version."""
