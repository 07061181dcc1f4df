"""Default parameters of the jobs and reports. Each can be overridden by a keyword argument."""

from datetime import date, timedelta

# A customer has churned after this many days without a purchase.
CHURN_DAYS = 120

# A customer's personal data is erased after this many days without a purchase.
ERASURE_DAYS = 365

# Default as-of date for reports: the last date in the sample tables.
# The `report` command never uses this default; it passes the dates from `report_dates` instead.
AS_OF = date(2025, 1, 1)


def report_dates(as_of: date) -> dict[str, object]:
    """Derive all report and model date parameters from `as_of`."""
    quarter_ago = as_of - timedelta(days=92)
    month_index = as_of.year * 12 + as_of.month - 1
    month_starts = [
        date((month_index - offset) // 12, (month_index - offset) % 12 + 1, 1)
        for offset in range(7)
    ]
    return {
        **dict.fromkeys(["as_of", "new_run", "cutoff"], as_of),
        **dict.fromkeys(["since", "old_run"], quarter_ago),
        "start": as_of + timedelta(days=1),
        "run_days": tuple(sorted({*month_starts, as_of})),
        "year": as_of.year - 1,
    }


# Default comparison dates for reports, relative to `AS_OF`.
QUARTER_AGO, MONTH_STARTS = (
    report_dates(AS_OF)[name] for name in ("since", "run_days")
)
