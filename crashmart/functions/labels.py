"""Bucketing, calendar names and display labels used by the dimensions and the dashboard."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

# Maps state and territory codes in the source records to the names used in boundary files.
STATE_NAMES = {
    "NSW": "New South Wales",
    "Vic": "Victoria",
    "Qld": "Queensland",
    "SA": "South Australia",
    "WA": "Western Australia",
    "Tas": "Tasmania",
    "NT": "Northern Territory",
    "ACT": "Australian Capital Territory",
}

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday")
WEEKEND = ("Saturday", "Sunday")

# Age bands as (lower bound, label). The labels are off by one year (17 maps to "18-25") to match the
# definitions in published rules and reports. Ages of 200 and above map to null.
AGE_BANDS = (
    (0, "0-17"),
    (17, "18-25"),
    (25, "26-40"),
    (40, "41-65"),
    (65, "65+"),
    (200, None),
)

# Speed limit categories as (lower bound in km/h, label).
SPEED_BANDS = (
    (0, "Very Low"),
    (31, "Low"),
    (51, "Medium"),
    (71, "High"),
    (101, "Very High"),
)


def band_label(value: Column, bands: Sequence[tuple[int, str | None]]) -> Column:
    """Return the label of the band containing the value, or null. ``bands`` must be in ascending order."""
    (lower_bound, label), *lower_bands = reversed(bands)
    case_expr = when(value >= lower_bound, label)
    for lower_bound, label in lower_bands:
        case_expr = case_expr.when(value >= lower_bound, label)
    return case_expr


def age_group(age: Column) -> Column:
    return band_label(age, AGE_BANDS)


def speed_category(speed_limit: Column) -> Column:
    return band_label(speed_limit, SPEED_BANDS)


def quarter(month: Column) -> Column:
    """Return the quarter of a month. Invalid months produce invalid quarters so that bad data stays visible."""
    return ceil(month / 3).cast("int")


def day_type(day_name: Column) -> Column:
    """Return ``Weekday`` or ``Weekend`` for a full English day name, otherwise null."""
    return when(day_name.isin(*WEEKDAYS), "Weekday").when(
        day_name.isin(*WEEKEND), "Weekend"
    )


def month_name(month: Column) -> Column:
    return _map_lookup(month, dict(enumerate(MONTH_NAMES, start=1)))


def state_name(code: Column) -> Column:
    return _map_lookup(code, STATE_NAMES)


def state_code(name: Column) -> Column:
    return _map_lookup(
        name, {full_name: code for code, full_name in STATE_NAMES.items()}
    )


def is_holiday() -> Column:
    """Return true for rows in the Christmas or Easter period."""
    return col("christmas_period") | col("easter_period")


def holiday_flag() -> Column:
    return when(is_holiday(), "Holiday").otherwise("Non-Holiday")


def format_count_label(label: Column, count: Column) -> Column:
    """Format a label with its count, such as ``Night: 1204``. Return null if either is null."""
    return concat(label, lit(": "), count.cast("string"))


def _map_lookup(key: Column, mapping: Mapping) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )
