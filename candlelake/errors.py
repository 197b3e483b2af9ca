"""Exceptions that callers are expected to handle."""


class UsageError(ValueError):
    """Raised when a job receives an invalid or unsupported request. The message gives the reason."""
