"""Shift constants behind the day rules.

All values are minutes after midnight or durations in minutes.  The defaults
are the office shift the dashboard applies: 08:00 to 17:00, with one hour of
lunch deducted when the day spans 13:00 to 14:00, and eight hours required.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ShiftPolicy:
    """Schedule used to compute worked minutes and the day status."""

    start_min: int = 480          # 08:00, expected first punch
    end_min: int = 1020           # 17:00, expected last punch
    lunch_start_min: int = 780    # 13:00, lunch counts if in <= this
    lunch_end_min: int = 840      # 14:00, ... and out >= this
    lunch_deduction: int = 60     # minutes taken off for lunch
    required_minutes: int = 480   # minutes that make a full day

    def __post_init__(self) -> None:
        if not 0 <= self.start_min <= self.end_min < 24 * 60:
            raise ValueError("shift start and end must be minutes of one day, start <= end")
        if self.lunch_start_min > self.lunch_end_min:
            raise ValueError("lunch start must not be after lunch end")
        if self.lunch_deduction < 0 or self.required_minutes < 0:
            raise ValueError("deduction and required minutes must be non-negative")


DEFAULT_POLICY = ShiftPolicy()
