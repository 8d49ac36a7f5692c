"""User-facing exceptions for invalid job input or configuration."""


class MoundworkError(Exception):
    """Base class for errors raised by this library."""


class MissingColumnsError(MoundworkError, ValueError):
    """An input is missing required columns."""


class NoDataError(MoundworkError, ValueError):
    """No input files, rows or stored table were found."""


class NoSamplesError(NoDataError):
    """The input contains no valid samples for the model."""


class ModelNotTrainedError(MoundworkError, ValueError):
    """Predictions were requested, but the model directory contains no trained model."""


class SetupError(MoundworkError, RuntimeError):
    """The session or stored table configuration is incompatible with the job."""
