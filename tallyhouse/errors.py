"""Errors raised when data or a requested change violates a declared rule."""


class ChangeRefused(Exception):
    """A guard rejected an update or a delete. Nothing was changed."""


class RowsInUse(ChangeRefused):
    """A delete was rejected because the target rows are still referenced by other rows."""


class ConstraintViolation(Exception):
    """Rows violate a declared constraint, or a written table has an unexpected size."""


class ConcurrentChange(Exception):
    """Another writer committed a new version of the store first. Nothing was changed."""
