"""The ten tables of the warehouse: eight dimensions shared by a crash fact and a person fact."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.types import StructType

from crashmart.functions import labels

CRASHES = "crash_records"
PEOPLE = "fatality_records"
REVISIONS = "crash_revisions"

# Facts stored as Parquet have this column besides their own, and a folder for each of its values.
FACT_YEAR = "fact_year"

AREA_STATISTIC_COLUMNS = (
    "population_2023_lga",
    "population_2023_remoteness",
    "dwelling_records",
)

# Warehouse columns that the records know under another name.
SOURCE_COLUMN_NAMES = {
    "day_of_week_name": "dayweek",
    "road_type": "national_road_type",
    "lga_name": "national_lga_name_2021",
    "sa4_name": "sa4_name_2021",
    "remoteness_area": "national_remoteness_areas",
}


@dataclass(frozen=True, eq=False)
class Table:
    """A table with its declared SQL ``types``, primary key first, and the raw input it is built from."""

    name: str
    source: str
    types: Mapping[str, str]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def schema(self) -> StructType:
        """The types of the table as built from records, where no text is too long and no area too large."""
        built = {
            name: "string" if sql.startswith("varchar") else sql
            for name, sql in self.types.items()
        }
        built.update(
            {name: "bigint" for name in AREA_STATISTIC_COLUMNS if name in built}
        )
        return StructType.fromDDL(
            ", ".join(f"{name} {sql}" for name, sql in built.items())
        )


@dataclass(frozen=True, eq=False)
class Dimension(Table):
    """One member per distinct natural key in the cleaned source.

    ``derived`` columns are a function of one column of the natural key, and ``looked_up`` ones come from
    other inputs. Members are numbered by first appearance, or in sort order with ``sorted_keys``.
    """

    derived: Mapping[str, tuple[Callable[[Column], Column], str]] = field(
        default_factory=dict
    )
    looked_up: tuple[str, ...] = ()
    sorted_keys: bool = False

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.columns[1:]

    @property
    def natural_key(self) -> tuple[str, ...]:
        return tuple(
            name
            for name in self.attributes
            if name not in (*self.derived, *self.looked_up)
        )


@dataclass(frozen=True, eq=False)
class Fact(Table):
    """One row per cleaned record. A column named like the key of a dimension refers to it."""

    @property
    def dimensions(self) -> tuple[Dimension, ...]:
        return tuple(
            dimension for dimension in DIMENSIONS if dimension.key in self.types
        )


DIM_LOCATION = Dimension(
    "dim_location",
    CRASHES,
    {
        "location_id": "int",
        "state": "varchar(20)",
        "lga_name": "varchar(100)",
        "sa4_name": "varchar(100)",
        "remoteness_area": "varchar(100)",
        "population_2023_lga": "int",
        "population_2023_remoteness": "int",
        "dwelling_records": "int",
    },
    looked_up=AREA_STATISTIC_COLUMNS,
)
DIM_CRASH_TYPE = Dimension(
    "dim_crash_type", CRASHES, {"crash_type_id": "int", "crash_type": "varchar(20)"}
)
DIM_DATE = Dimension(
    "dim_date",
    CRASHES,
    {
        "date_id": "int",
        "year": "int",
        "month": "int",
        "quarter": "int",
        "day_of_week_name": "varchar(20)",
        "day_type": "varchar(10)",
    },
    derived={
        "quarter": (labels.quarter, "month"),
        "day_type": (labels.day_type, "day_of_week_name"),
    },
    sorted_keys=True,
)
DIM_HOLIDAY = Dimension(
    "dim_holiday",
    CRASHES,
    {"holiday_id": "int", "christmas_period": "boolean", "easter_period": "boolean"},
)
DIM_PERSON = Dimension(
    "dim_person",
    PEOPLE,
    {
        "person_id": "int",
        "age": "int",
        "age_group": "varchar(10)",
        "gender": "varchar(20)",
        "road_user": "varchar(50)",
    },
    derived={"age_group": (labels.age_group, "age")},
)
DIM_TIME = Dimension(
    "dim_time", CRASHES, {"time_of_day_id": "int", "time_of_day": "varchar(20)"}
)
DIM_VEHICLE = Dimension(
    "dim_vehicle",
    CRASHES,
    {
        "vehicle_id": "int",
        "bus_involvement": "varchar(10)",
        "heavy_rigid_truck_involvement": "varchar(10)",
        "articulated_truck_involvement": "varchar(10)",
    },
)
DIM_ROAD = Dimension(
    "dim_road",
    CRASHES,
    {
        "road_id": "int",
        "road_type": "varchar(50)",
        "speed_limit": "int",
        "speed_category": "varchar(20)",
    },
    derived={"speed_category": (labels.speed_category, "speed_limit")},
)

FACT_CRASH = Fact(
    "fact_fatal_crash",
    CRASHES,
    {
        "fact_crash_id": "bigint",
        "crash_id": "bigint",
        "date_id": "int",
        "holiday_id": "int",
        "location_id": "int",
        "road_id": "int",
        "vehicle_id": "int",
        "crash_type_id": "int",
        "number_fatalities": "int",
        "crash_count": "int",
    },
)
FACT_PERSON = Fact(
    "fact_person_fatality",
    PEOPLE,
    {
        "fact_person_fatality_id": "bigint",
        "crash_id": "bigint",
        "date_id": "int",
        "holiday_id": "int",
        "person_id": "int",
        "location_id": "int",
        "road_id": "int",
        "vehicle_id": "int",
        "crash_type_id": "int",
        "time_of_day_id": "int",
        "fatality_count": "int",
    },
)

DIMENSIONS = (
    DIM_LOCATION,
    DIM_CRASH_TYPE,
    DIM_DATE,
    DIM_HOLIDAY,
    DIM_PERSON,
    DIM_TIME,
    DIM_VEHICLE,
    DIM_ROAD,
)
CRASH_DIMENSIONS = tuple(
    dimension for dimension in DIMENSIONS if dimension.source == CRASHES
)
FACTS = (FACT_CRASH, FACT_PERSON)
# In load order: a table comes after those it refers to.
TABLES = (*DIMENSIONS, *FACTS)
DEATH_COLUMNS = {
    FACT_CRASH.name: "number_fatalities",
    FACT_PERSON.name: "fatality_count",
}
