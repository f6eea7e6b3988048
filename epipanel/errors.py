"""Exceptions raised when a job receives invalid input."""


class DataError(ValueError):
    """The input cannot be processed as it is."""


class IncompleteFetchError(DataError):
    """A fetch lacks a usable document for one of its feeds."""


class ValidationError(DataError):
    """A table violates a fatal data-quality rule."""


class ModelError(DataError):
    """A model cannot be fitted or found."""
