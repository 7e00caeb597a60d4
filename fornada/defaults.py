"""Default dates and random seed for the built-in jobs.

Jobs never read the system clock, so reruns are deterministic.
"""

from datetime import date, datetime

from fornada.model import DateRange

AS_OF = date(2025, 5, 31)
LOAD_TIME = datetime(2025, 6, 1)
TODAY = LOAD_TIME.date()
REPORT_RANGE = DateRange.trailing_year(AS_OF)
SEED = 123
