"""Exceptions that jobs raise to avoid writing incorrect or partial results."""


class RatecastError(Exception):
    """Base class for all ratecast exceptions."""


class SchemaError(RatecastError):
    """An input is missing required columns."""


class NoModelError(RatecastError):
    """No complete model is available for scoring."""


class TrainingError(RatecastError):
    """A model cannot be trained on the available data."""


class MalformedRateError(RatecastError):
    """A non-missing rate could not be parsed as a number in strict mode."""
