"""Exceptions for errors that the caller can fix, as opposed to Spark or cluster failures."""


class QuotewrightError(Exception):
    """Base class for errors explicitly raised by this library."""


class InputError(QuotewrightError):
    """A file or table is missing, malformed or lacks a required column."""


class ConfigurationError(QuotewrightError):
    """The Spark session is missing a setting that the job requires."""


class OutputError(QuotewrightError):
    """An output could not be published, or its folder belongs to a different run."""
