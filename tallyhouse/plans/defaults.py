"""Default dates and timestamps for jobs, taken from the migration rehearsal.

Fixed defaults make results reproducible when jobs are called from Python. The CLI never uses them: ``as_of`` defaults
to the current time, and all other dates are required.
"""

STAT_DATE = "2026-01-01"
STAT_MONTH = "202601"
NEW_BATCH_FROM = "2026-03-01"
FIRST_BUSINESS_DATE = "2024-01-01"
LAST_BUSINESS_DATE = "2026-03-31"
STALL_CHECK_TIME = "2026-04-01T00:00:00"
CHECK_INSTANT = "2026-03-30T23:00:00Z"

REHEARSAL_DATES = (
    STAT_DATE,
    STAT_MONTH,
    NEW_BATCH_FROM,
    FIRST_BUSINESS_DATE,
    LAST_BUSINESS_DATE,
)
