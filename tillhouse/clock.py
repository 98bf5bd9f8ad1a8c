"""The business date, used as the default cutoff date for every job."""

from datetime import date

_pinned: date | None = None


def today() -> date:
    """Return the pinned date if one is set, otherwise the system date."""
    return _pinned or date.today()


def pin_today(as_of: date | None) -> None:
    """Pin this process's business date to `as_of` to reproduce that day's reports. Pass None to unpin it."""
    global _pinned
    _pinned = as_of
