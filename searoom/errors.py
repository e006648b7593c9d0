"""Exceptions raised when a job cannot continue."""


class MissingInputError(FileNotFoundError):
    """An input directory or table does not exist or contains no files."""


class EmptyResultError(ValueError):
    """A stage has no rows to process or publish."""


class OutOfOrderError(ValueError):
    """A batch is older than an already merged batch and would revert its changes."""


class NotRankedError(MissingInputError):
    """The stored pairs have not been ranked yet, or their ranking was invalidated when they were overwritten."""
