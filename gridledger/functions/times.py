"""Date and timestamp arithmetic that is independent of the session time zone."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKET_TIME_ZONE = "Europe/Stockholm"
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
HOURS_OF_DAY = range(24)


def epoch_hour(instant: Column | str) -> Column:
    """Return the number of whole hours since 1970-01-01 UTC."""
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR)


def utc_hour_start(instant: Column | str) -> Column:
    return F.timestamp_seconds(epoch_hour(instant) * SECONDS_PER_HOUR)


def utc_hour_of_day(instant: Column | str) -> Column:
    return F.pmod(epoch_hour(instant), F.lit(24))


def micros_past_hour(instant: Column | str) -> Column:
    return F.pmod(F.unix_micros(instant), F.lit(MICROS_PER_HOUR))


def utc_clock_text(instant: Column | str) -> Column:
    """Format the UTC time as HH:mm, such as `17:45`."""
    minute = F.floor(F.pmod(F.unix_seconds(instant), F.lit(SECONDS_PER_HOUR)) / 60)
    parts = (utc_hour_of_day(instant), minute)
    return F.concat_ws(":", *(F.lpad(part.cast("string"), 2, "0") for part in parts))


def utc_day(instant: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(instant), "month")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def local_day(instant: Column | str) -> Column:
    """Return the timestamp's date in the market time zone."""
    return utc_day(F.from_utc_timestamp(instant, MARKET_TIME_ZONE))


def local_hour_of_day(instant: Column | str) -> Column:
    return utc_hour_of_day(F.from_utc_timestamp(instant, MARKET_TIME_ZONE))


def local_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight in the market time zone on the given date."""
    return F.to_utc_timestamp(utc_midnight(day), MARKET_TIME_ZONE)


def add_hours(instant: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp, unaffected by DST transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + hours * MICROS_PER_HOUR)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours elapsed from `start` to `end`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def local_day_hours(day: Column | str) -> Column:
    """Return the number of hours in a local day: 24, or 23 or 25 on DST transitions."""
    return hours_between(local_midnight(day), local_midnight(F.date_add(day, 1))).cast(
        "int"
    )


def date_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of the dates from `start` to `end`, inclusive."""
    return F.sequence(start, end, F.expr("interval 1 day"))


def date_key(day: Column | str) -> Column:
    """Encode a date as an integer such as 20241027, or 0 if null. Sets of days use these keys."""
    return F.zeroifnull(F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day))


def expand_to_full_months(date_keys: Collection[int]) -> set[int]:
    """Expand date keys to cover every day of their months."""
    return {key // 100 * 100 + day for key in date_keys for day in range(1, 32)}


def _date_from_key(key: int) -> Column:
    return F.make_date(F.lit(key // 10_000), F.lit(key // 100 % 100), F.lit(key % 100))


def is_in_date_keys(day: Column | str, date_keys: Collection[int]) -> Column:
    """Check whether a date's key is in `date_keys`."""
    return date_key(day).isin(sorted(date_keys))


def is_on_utc_days(instant: str, date_keys: Collection[int]) -> Column:
    """Check whether a timestamp's UTC date is in `date_keys`, with bounds for filter pushdown."""
    if not date_keys:
        return F.lit(False)
    start = utc_midnight(_date_from_key(min(date_keys)))
    end = utc_midnight(F.date_add(_date_from_key(max(date_keys)), 1))
    return F.col(instant).between(start, end) & is_in_date_keys(
        utc_day(instant), date_keys
    )


def month_number(day: Column | str) -> Column:
    """Return a sequential month index, in which consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= 5


def season(day: Column | str) -> Column:
    """Return the meteorological season; winter is December to February."""
    names = F.lit(["winter", "spring", "summer", "autumn"])
    return F.get(names, (F.month(day) % 12 / 3).cast("int"))
