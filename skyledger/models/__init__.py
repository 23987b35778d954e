"""Models fitted on flight data. Predictive models train only on dates before a cutoff."""

from datetime import date

DEFAULT_CUTOFF = date(2023, 1, 1)
