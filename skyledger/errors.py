"""Exceptions raised by the library's jobs."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative job reaches its iteration limit without converging."""
