"""Default reporting period for the named queries."""

from datetime import date, datetime, timezone

FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2025, 4, 30)
# Start time of the first nightly run after the reporting period.
AS_OF = datetime(2025, 5, 1, 3, tzinfo=timezone.utc)
MONTH_ENDS = tuple(
    datetime(2025, month, 1, tzinfo=timezone.utc) for month in (2, 3, 4, 5)
)
# Train/test split dates: models are trained on earlier days and evaluated from these dates onward.
FORECAST_START = date(2025, 4, 14)
RISK_WEEK_START = date(2025, 4, 24)
