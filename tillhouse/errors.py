"""Exceptions that abort a load."""


class DataError(ValueError):
    """Raised when a table violates a constraint that downstream steps depend on."""
