"""Exceptions for job failures that an operator can act on."""


class HiretideError(Exception):
    """Base exception; the CLI logs these without a stack trace."""


class MissingInputError(HiretideError):
    """A job's required input data does not exist yet."""


class InconsistentStoreError(HiretideError):
    """A snapshot row has no matching payload, or more than one."""


class UnsafeQueryError(HiretideError):
    """A SQL statement was rejected because it may not be read-only."""


class InvalidQueryError(UnsafeQueryError):
    """A SQL statement can't be parsed or contains an unresolved reference."""


class SizeLimitError(HiretideError):
    """A table that must be small exceeds its size limit."""
