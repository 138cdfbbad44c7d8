"""Exceptions that callers are expected to handle."""


class TierhouseError(Exception):
    """Base class for all tierhouse exceptions."""


class ConfigError(TierhouseError, ValueError):
    """A configuration value is missing or invalid."""


class CheckFailed(TierhouseError, ValueError):
    """A data quality check failed and the policy requires the job to stop."""


class TableNotFound(TierhouseError):
    """No table exists at the path."""


class TableExists(TierhouseError):
    """A write in ``error`` mode found an existing table at the target path."""


class VersionNotFound(TierhouseError):
    """The table has no such version, or did not exist yet at the given time."""


class VersionExpired(VersionNotFound):
    """The requested version has been expired by vacuum."""


class SchemaMismatch(TierhouseError):
    """The data does not match the table's columns, types or partitioning."""


class WriteConflict(TierhouseError):
    """A concurrent writer modified the data that this write was based on."""


class StaleBatch(TierhouseError):
    """The batch starts from an offset that no longer matches the table's committed offset."""


class AmbiguousMerge(TierhouseError):
    """Multiple source rows match the same target row."""


class IncompletePublish(TierhouseError):
    """A database did not receive exactly the rows that were sent to it."""
