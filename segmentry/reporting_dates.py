"""Fixed reporting dates that make the predefined jobs reproducible.

Operators and builds take their dates as arguments; only the ``jobs`` modules use these.
"""

from datetime import date, datetime

# As-of dates for the first and second extracts of profiles and consent.
AS_OF = datetime(2025, 6, 30)
NEXT_AS_OF = datetime(2025, 7, 14)

# The dates on which those two extracts were taken.
EXTRACT_DATES = (date(2025, 7, 2), date(2025, 7, 14))

# Times of the scheduled morning runs after each extract.
FIRST_CLOCK = datetime(2025, 7, 2, 9, 30)
CLOCK = datetime(2025, 7, 14, 9, 30)

# The month of daily history that ends on the as-of date, and the previous month-end.
HISTORY_DATES = (date(2025, 6, 1), date(2025, 6, 30))
PREVIOUS_MONTH_END = datetime(2025, 5, 31)

# As-of date of the daily run that ingests the files delivered after the second extract.
DAILY_AS_OF = datetime(2025, 7, 15)

# As-of date whose metrics are compared with the AS_OF baseline to detect drift.
DRIFT_AS_OF = datetime(2025, 7, 23)

# Reference time for source freshness checks.
FRESHNESS_CLOCK = datetime(2025, 7, 15, 12)
