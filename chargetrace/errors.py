"""User-facing exceptions."""


class InputError(ValueError):
    """Raised when an input or rule is missing or invalid."""
