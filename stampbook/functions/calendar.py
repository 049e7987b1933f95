"""Column expressions for the calendar dimension."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_attributes(
    day: Column, financial_start_month: int = 4
) -> dict[str, Column]:
    """Return all calendar dimension columns for ``day``, in schema order.

    Weeks run from Monday to Sunday and periods are numbered from 1970. A financial year is labelled with
    the calendar year in which it starts; its weeks are seven-day blocks counted from its first day.
    """
    year = F.year(day)
    quarter = F.quarter(day)
    month = F.month(day)
    week_start = F.date_sub(day, F.weekday(day))
    return {
        "date": day,
        "year": year,
        "quarter": quarter,
        "month": month,
        "monthname": F.monthname(day),
        "dayofmonth": F.dayofmonth(day),
        "dayofweek": F.weekday(day) + 1,
        "weekofyear": F.weekofyear(day),
        "dayofyear": F.dayofyear(day),
        "dayname": F.dayname(day),
        "weekpart": F.when(F.weekday(day) >= 5, "Weekend").otherwise("Weekday"),
        "daynumber": F.unix_date(day),
        "yearnumber": year - 1970,
        "quarternumber": (year - 1970) * 4 + quarter - 1,
        "monthnumber": (year - 1970) * 12 + month - 1,
        **_period_labels("year", day),
        **_period_bounds("month", F.trunc(day, "month"), months=1),
        **_period_bounds("year", F.trunc(day, "year"), months=12),
        **_period_bounds("quarter", F.trunc(day, "quarter"), months=3),
        "start_of_week": week_start,
        "end_of_week": F.date_add(week_start, 6),
        **_financial_attributes(day, offset=financial_start_month - 1),
    }


def _financial_attributes(day: Column, offset: int) -> dict[str, Column]:
    """Derive financial periods from the calendar periods of ``day`` shifted back by ``offset`` months."""
    shifted_day = F.add_months(day, -offset)
    year_start = F.add_months(F.trunc(shifted_day, "year"), offset)
    elapsed_days = F.datediff(day, year_start)
    return {
        "financial_year": F.year(shifted_day),
        "financial_quarter": F.quarter(shifted_day),
        "financial_month": F.month(shifted_day),
        "financial_weekofyear": F.floor(elapsed_days / 7).cast("int") + 1,
        "financial_dayofyear": elapsed_days + 1,
        **_period_labels("financial_year", shifted_day),
        **_period_bounds("financial_year", year_start, months=12),
        **_period_bounds(
            "financial_quarter",
            F.add_months(F.trunc(shifted_day, "quarter"), offset),
            months=3,
        ),
    }


def _period_labels(prefix: str, day: Column) -> dict[str, Column]:
    return {
        f"{prefix}_quarter": F.format_string("%d-Q%d", F.year(day), F.quarter(day)),
        f"{prefix}_month": F.format_string("%d-%02d", F.year(day), F.month(day)),
    }


def _period_bounds(period: str, start: Column, months: int) -> dict[str, Column]:
    return {
        f"start_of_{period}": start,
        f"end_of_{period}": F.date_sub(F.add_months(start, months), 1),
    }
