"""Default reporting dates and cutoffs for jobs."""

from __future__ import annotations

from datetime import date, datetime

# The last day of the fiscal year, used as the reference date for risks, actions and evaluations.
AS_OF = date(2025, 1, 31)
# The last day of training data; the following month is held out.
ORIGIN = date(2024, 12, 31)
# The nightly run date, which is the last day covered by the staged files.
NIGHT = date(2025, 2, 9)
# Batch boundaries for jobs that load their input incrementally.
ORDER_LOAD_CUTOFF = datetime(2024, 12, 1)
REFRESH_CUTOFF = datetime(2025, 1, 27)
# The store trial runs from this day to AS_OF.
TRIAL_START = date(2024, 11, 1)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing `day`, shifted by `month_offset` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)
