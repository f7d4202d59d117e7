"""Exceptions that abort a job before it issues payouts or publishes output."""


class TillbookError(Exception):
    """Base class for errors raised by this library."""


class SchemaError(TillbookError):
    """A table or column is missing, or a column has the wrong type."""


class MasterDataError(TillbookError):
    """Parameters, terminals, merchants or the payer account are ambiguous or missing."""


class BooksError(TillbookError):
    """A write failed because the books are read-only or a concurrent writer committed first."""
