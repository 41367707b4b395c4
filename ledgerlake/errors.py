"""Exceptions for actionable job failures."""


class LedgerLakeError(Exception):
    """Base class for errors raised explicitly by the jobs."""


class MissingTableError(LedgerLakeError):
    """A job's input table does not exist."""


class MalformedLinesError(LedgerLakeError):
    """Strict validation found a malformed date or amount."""


class IncompleteWriteError(LedgerLakeError):
    """Some rows were not written to the target table; rerunning the job completes the write."""


class StateMismatchError(LedgerLakeError):
    """Persisted state is inconsistent, so continuing would lose or duplicate rows."""
