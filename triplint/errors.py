"""Exceptions raised when input validation or output verification fails."""


class InputError(ValueError):
    """The input cannot be audited. Raised before anything is written, with the name of the offending file."""


class VerificationError(RuntimeError):
    """The written output does not reconcile with the input."""
