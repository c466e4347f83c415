"""Exceptions that a scheduler or an operator is expected to handle."""


class JobError(RuntimeError):
    """A job aborted. Data published before it started is still readable."""


class EmptyInputError(JobError):
    """The input was empty, which indicates an upstream failure."""


class IntegrityError(JobError):
    """Stored tables violate a not-null, unique-key or foreign-key constraint."""
