"""Exceptions raised to abort a job."""


class KerbstoneError(Exception):
    """Base class for all Kerbstone exceptions."""


class ConfigurationError(KerbstoneError):
    """Raised when a required setting is missing or invalid."""


class SchemaError(KerbstoneError):
    """Raised when an input is missing required columns."""


class MissingInputError(KerbstoneError):
    """Raised when no files are found for a required input."""


class UnparseableValuesError(KerbstoneError):
    """Raised in strict mode when lines or values cannot be parsed."""


class UnresolvedFactsError(KerbstoneError):
    """Raised when a fact batch is rejected because some rows have no matching dimension member."""

    def __init__(self, n_unresolved: int):
        super().__init__(
            f"{n_unresolved} facts lack a dimension member, so none of the batch was stored"
        )
        self.n_unresolved = n_unresolved


class StorageError(KerbstoneError):
    """A table is absent, or another writer changed it first."""
