"""Default reporting dates for jobs."""

from datetime import date

OPENING_DATE = date(2023, 12, 31)
CLOSING_DATE = date(2024, 6, 30)

# Date range of the daily and monthly time series.
HISTORY_START = date(2023, 1, 1)
HISTORY_END = date(2024, 12, 31)
