"""Validation of the ``yyyyMM`` parameter used by monthly jobs."""

import re

_MONTH = re.compile(r"[1-9][0-9]{3}(0[1-9]|1[0-2])")


def is_month(value: object) -> bool:
    """Return True if the value is a valid month string in ``yyyyMM`` format."""
    return isinstance(value, str) and _MONTH.fullmatch(value) is not None


def require_month(value: str) -> str:
    """Validate and return the month, so invalid input never reaches a path or SQL statement."""
    if not is_month(value):
        raise ValueError(f"expected a month as yyyyMM, got {value!r}")
    return value
