"""Custom exception classes."""


class RooftallyError(Exception):
    """Base class for errors raised by this library."""


class NoExtractsError(RooftallyError):
    """Raised when a run has no months or no files to process."""


class MissingColumnError(RooftallyError):
    """Raised when a feed is missing a required column."""


class ReconciliationError(RooftallyError):
    """Raised when row counts fail to reconcile."""


class BoundaryError(RooftallyError):
    """Raised when a boundary layer is unreadable or uses an unsupported coordinate reference system."""


class StorageError(RooftallyError):
    """Raised when a directory cannot be used for the requested operation."""
