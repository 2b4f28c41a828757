"""Exceptions that callers may want to handle separately."""


class MissingInputError(ValueError):
    """A required file, table or column is missing."""


class BadDataError(ValueError):
    """The data violates a constraint that the job depends on, such as a declared key."""


class NotConvergedError(RuntimeError):
    """Model fitting reached its iteration limit without converging."""
