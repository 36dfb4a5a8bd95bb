"""User-facing exceptions raised by jobs."""


class AftercastError(Exception):
    """Base class for expected job failures."""


class InputError(AftercastError):
    """An input is missing a required column or month, or has no valid rows."""


class TableNotFoundError(InputError):
    """A table does not exist at the expected location."""


class QualityGateError(AftercastError):
    """A critical check failed while the quality mode was ``fail``."""


class ConcurrentUpdateError(AftercastError):
    """Another job committed to the same store first."""
