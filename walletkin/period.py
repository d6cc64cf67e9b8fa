"""Calendar dates and inclusive date ranges."""

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set


@dataclass(frozen=True)
class Period:
    """A date range from ``first_day`` to ``last_day``, inclusive."""

    first_day: date
    last_day: date

    def __post_init__(self):
        if self.first_day > self.last_day:
            raise ValueError("a period needs at least one day")

    @classmethod
    def ending(cls, last_day: date | str, n_days: int) -> "Period":
        """Create a period of ``n_days`` days ending on ``last_day``, given as a date or a ``ddmmyyyy`` string."""
        if isinstance(last_day, str):
            if not re.fullmatch("[0-9]{8}", last_day):
                raise ValueError(
                    f"the last day must be written ddmmyyyy, not {last_day!r}"
                )
            last_day = date(int(last_day[4:]), int(last_day[2:4]), int(last_day[:2]))
        return cls(last_day - timedelta(days=n_days - 1), last_day)

    def days(self) -> list[date]:
        n_days = (self.last_day - self.first_day).days + 1
        return [self.first_day + timedelta(days=offset) for offset in range(n_days)]

    def holds(self, day: Column) -> Column:
        """Check whether a date is in the period; false for null dates. Supports predicate pushdown."""
        return day.isNotNull() & day.between(self.first_day, self.last_day)


def distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates in sorted order. The result is small: at most one value per calendar day."""
    return sorted(df.agg(collect_set(column)).first()[0])
