"""Helpers for run dates and their ``dd_mm_yy`` labels in file names."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PREFIX_PATTERN = r"(?s)^(\d\d)_(\d\d)_(\d\d).*"


def format_day_label(day: date) -> str:
    """Format a Python date as ``dd_mm_yy``."""
    return day.strftime("%d_%m_%y")


def day_label(day: Column) -> Column:
    """Format a date column as ``dd_mm_yy``."""
    return F.date_format(day, "dd_MM_yy")


def parse_date_prefix(name: Column) -> Column:
    """Parse a name's ``dd_mm_yy`` prefix as a date in 20yy; null if missing or invalid."""
    iso_date = F.regexp_replace(name, _DATE_PREFIX_PATTERN, "20$3-$2-$1")
    return F.when(name.rlike(_DATE_PREFIX_PATTERN), iso_date.try_cast("date"))


def date_array_literal(days: Iterable[date]) -> Column:
    """Return the given dates as an array literal."""
    return F.expr(f"CAST(array({_format_date_literals(days)}) AS array<date>)")


def resolve_day_label(label: Column, days: Iterable[date]) -> Column:
    """Look up the date in ``days`` that matches a label, regardless of century."""
    entries = ", ".join(
        f"'{format_day_label(day)}', {_format_date_literals([day])}"
        for day in sorted(set(days))
    )
    return F.expr(f"map({entries})")[label]


def run_date_in(days: Iterable[date]) -> Column:
    """Build a ``run_date IN (...)`` predicate that allows partition pruning and file skipping."""
    literals = _format_date_literals(days)
    return F.expr(f"run_date IN ({literals})" if literals else "false")


def _format_date_literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in days)
