"""Exceptions that jobs report to the operator."""


class FleetPostureError(Exception):
    """Base class for fatal job errors. The message explains what to fix."""


class SourceUnavailable(FleetPostureError):
    """A table has no configured location or cannot be read."""


class StatementFailed(FleetPostureError):
    """Spark rejected a user-supplied SQL statement."""


class NothingToSync(FleetPostureError):
    """No users remain or no records result, which points at a broken source rather than an empty fleet."""


class OutputExists(FleetPostureError):
    """An output path already exists. Jobs never overwrite existing output."""


class UnknownRun(FleetPostureError):
    """The run to resume was never started."""
