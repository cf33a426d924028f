"""Exceptions raised when a job cannot start or continue."""


class GroundstopError(Exception):
    """Base class for errors with an actionable message for the operator."""


class MissingInputError(GroundstopError, FileNotFoundError):
    """Raised when a required table, directory, column or model is missing."""


class SizeLimitError(GroundstopError):
    """Raised when a table that must fit in a single process exceeds its size limit."""
