"""Calendar month helpers for ``yyyyMM`` keys, consecutive month numbers, dates and search windows."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_KEY_PATTERN = "[0-9]{4}(?:0[1-9]|1[0-2])"


def shift_month(key: str, months: int) -> str:
    """Add a number of months to a ``yyyyMM`` key."""
    year, month = divmod(int(key[:4]) * 12 + int(key[4:]) - 1 + months, 12)
    return f"{year:04d}{month + 1:02d}"


def previous_month(run_date: date) -> str:
    """Return the key of the calendar month before ``run_date``, which is the month that the run covers."""
    return shift_month(f"{run_date.year:04d}{run_date.month:02d}", -1)


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of calendar months from ``first`` to ``last``, both in ``yyyyMM`` format."""

    first: str
    last: str

    def __post_init__(self) -> None:
        for key in (self.first, self.last):
            if not re.fullmatch(_MONTH_KEY_PATTERN, key):
                raise ValueError(f"not a yyyyMM month: {key!r}")
        if self.first > self.last:
            raise ValueError(
                f"the range starts in {self.first}, after its end in {self.last}"
            )

    @classmethod
    def of_year(cls, year: int) -> "MonthRange":
        return cls(f"{year:04d}01", f"{year:04d}12")

    @classmethod
    def before(cls, run_date: date) -> "MonthRange":
        """Return a range containing only the month before ``run_date``."""
        return cls(previous_month(run_date), previous_month(run_date))

    @property
    def numbers(self) -> range:
        """The months as :func:`month_number` values."""
        first, last = (
            int(key[:4]) * 12 + int(key[4:]) - 1 for key in (self.first, self.last)
        )
        return range(first, last + 1)

    @property
    def keys(self) -> list[str]:
        return [shift_month(self.first, offset) for offset in range(len(self.numbers))]

    def as_array(self) -> Column:
        """Return the keys as an array literal, to be exploded into one row per month."""
        return F.split(F.lit(",".join(self.keys)), ",")


def is_month_key(key: Column | str) -> Column:
    """Check whether a string is exactly six ASCII digits ending in 01 to 12. Return null for null input."""
    return F.regexp_like(key, F.lit(rf"\A{_MONTH_KEY_PATTERN}\z"))


def month_key(year: Column, month: Column) -> Column:
    """Format a numeric year and month as a ``yyyyMM`` key."""
    return F.concat(year.cast("string"), F.lpad(month.cast("string"), 2, "0"))


def month_number(year: Column, month: Column) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one across year boundaries."""
    return year.cast("bigint") * 12 + month - 1


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of a month, or null unless the year has four digits and the month is valid."""
    return F.when(
        year.between(1000, 9999) & month.between(1, 12),
        F.make_date(year, month, F.lit(1)),
    )


def month_number_to_date(number: Column) -> Column:
    """Convert a :func:`month_number` value to the first day of that month."""
    return month_start(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"))


def half_months(key: Column | str) -> Column:
    """Return a month's two search windows ``(ds, de)``. The search accepts day 31 in every month."""
    month_prefix = F.concat(F.substring(key, 1, 4), F.lit("."), F.substring(key, 5, 2))
    return F.array(
        *(
            F.struct(
                F.concat(month_prefix, F.lit(ds)).alias("ds"),
                F.concat(month_prefix, F.lit(de)).alias("de"),
            )
            for ds, de in ((".01", ".15"), (".16", ".31"))
        )
    )


def search_window_month_key(window_start: Column | str) -> Column:
    """Convert a search window's ``yyyy.MM.dd`` start date to a ``yyyyMM`` key."""
    return F.concat(F.substring(window_start, 1, 4), F.substring(window_start, 6, 2))


def previous_month_key(run_date: Column) -> Column:
    """Compute :func:`previous_month` for a date column."""
    return F.date_format(F.add_months(run_date, -1), "yyyyMM")


def utc_date(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to its UTC hour, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
