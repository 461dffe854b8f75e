"""Base exception for expected job failures."""


class JobError(RuntimeError):
    """Raised when a job cannot start or finish. The message has everything an operator needs."""
