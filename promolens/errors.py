"""Exceptions for job failures that require operator action."""


class PromolensError(Exception):
    """Base class for all errors explicitly raised by the library."""


class InputError(PromolensError):
    """An input, argument or session setting is missing or invalid."""


class SnapshotExistsError(PromolensError):
    """A snapshot would be replaced without confirmation."""


class ConcurrentWriteError(PromolensError):
    """Another writer committed to a store after this one opened it."""
