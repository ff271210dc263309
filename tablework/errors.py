"""Exceptions raised when a job's input or output fails validation."""


class SchemaMismatchError(ValueError):
    """The input has columns that are not in the target schema, or is missing required columns."""


class DuplicateKeyError(ValueError):
    """A strict insert found a key that already exists in the target or is duplicated in the input."""


class AmbiguousLookupError(ValueError):
    """A single-row lookup matched multiple rows."""


class NumericOverflowError(ValueError):
    """A numeric value is out of range for its target column."""


class IncompleteExportError(RuntimeError):
    """Some rows cannot be represented in the export format."""


class RowCountMismatchError(RuntimeError):
    """The source and target row counts differ."""
