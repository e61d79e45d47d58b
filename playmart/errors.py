"""Exceptions raised for invalid job input or warehouse state."""


class PlaymartError(Exception):
    """Base class for all errors explicitly raised by this library."""


class PathListError(PlaymartError):
    """A path list file is missing, is unreadable, or does not match the target table."""


class BadRecordError(PlaymartError):
    """A record failed validation during a strict load."""


class RequiredValueError(PlaymartError):
    """A write was rejected because a required column contained a null."""


class MissingTableError(PlaymartError):
    """A job needs a table that has not been built."""


class UnbalancedLoadError(PlaymartError):
    """The rows in the fact table do not reconcile with the staged events."""


class StepFailedError(PlaymartError):
    """A build step failed on every attempt."""


class CheckpointMismatchError(PlaymartError):
    """A stream was started with a different checkpoint from the one used to populate its tables."""


class NoWarehouseError(PlaymartError):
    """A folder holds no warehouse, or its warehouse cannot have the database name asked for."""


class UnknownLoadError(PlaymartError):
    """The requested load is not in the warehouse's load history."""


class SchemaMismatchError(PlaymartError):
    """Two tables cannot be compared because their columns or types differ."""
