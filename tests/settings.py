"""The check time and batch cutoffs assumed by the jobs' reference SQL."""

from tests.tables import utc_timestamp

CHECK_TIME = utc_timestamp("2024-10-29T18:00")
LOAD_CUTOFFS = (
    utc_timestamp("2024-01-01"),
    utc_timestamp("2024-10-01"),
    utc_timestamp("2024-10-27"),
)
