"""Exceptions for user-actionable job failures."""


class ArrcastError(Exception):
    """Base class for errors that stop a job. The message explains the cause."""


class MissingTableError(ArrcastError):
    """A required source or warehouse table does not exist."""


class InvalidInputError(ArrcastError):
    """A table exists but is empty, is missing columns or contains values of the wrong type."""


class NoModelError(InvalidInputError):
    """The requested model has not been saved, or the company has too little data to train one."""


class FailedCheckError(ArrcastError):
    """A data quality check failed and the run is configured to stop on failure."""
