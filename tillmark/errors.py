"""Exceptions raised by tillmark jobs."""


class TillmarkError(Exception):
    """Base class for errors that abort a job."""


class MissingInputError(TillmarkError):
    """Raised when a required table or model does not exist."""


class DataError(TillmarkError):
    """Raised when input data or output awaiting publication violates a required constraint."""


class NotFittedError(TillmarkError):
    """Raised when an estimator is used to transform rows before it has been fitted."""


class ConvergenceError(TillmarkError):
    """Raised when a fit does not converge within the iteration limit. The result is discarded."""
