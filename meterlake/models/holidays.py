"""UK bank holidays observed in England and Wales."""

from calendar import MONDAY, SATURDAY
from datetime import date, timedelta

from dateutil.easter import easter
from dateutil.relativedelta import relativedelta, weekday

# Rescheduled and one-off holidays for national occasions.
MOVED_HOLIDAYS = {
    date(2002, 5, 27): date(2002, 6, 4),
    date(2012, 5, 28): date(2012, 6, 4),
    date(2020, 5, 4): date(2020, 5, 8),
    date(2022, 5, 30): date(2022, 6, 2),
}
EXTRA_HOLIDAYS = (
    date(2002, 6, 3),
    date(2011, 4, 29),
    date(2012, 6, 5),
    date(2022, 6, 3),
    date(2022, 9, 19),
    date(2023, 5, 8),
)


def uk_holidays(start_date: date, end_date: date) -> list[date]:
    """Return the bank holidays from ``start_date`` to ``end_date``, inclusive."""
    regular = [
        day
        for year in range(start_date.year, end_date.year + 1)
        for day in _regular_holidays(year)
    ]
    return sorted(
        day
        for day in {*(MOVED_HOLIDAYS.get(day, day) for day in regular), *EXTRA_HOLIDAYS}
        if start_date <= day <= end_date
    )


def _regular_holidays(year: int) -> list[date]:
    first_monday = relativedelta(weekday=weekday(MONDAY, 1))
    last_monday = relativedelta(weekday=weekday(MONDAY, -1))
    fixed_holidays = [date(year, 1, 1), date(year, 12, 25), date(year, 12, 26)]
    holidays = [
        *fixed_holidays,
        easter(year) - timedelta(days=2),
        easter(year) + timedelta(days=1),
        date(year, 5, 1) + first_monday,
        date(year, 5, 31) + last_monday,
        date(year, 8, 31) + last_monday,
    ]
    # A fixed-date holiday that falls on a weekend adds a substitute holiday on the next working day.
    for day in [day for day in fixed_holidays if day.weekday() >= SATURDAY]:
        while day.weekday() >= SATURDAY or day in holidays:
            day += timedelta(days=1)
        holidays.append(day)
    return holidays
