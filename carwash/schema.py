"""Declared schemas of the vehicle registry: nine typed tables, their keys,
string widths and foreign keys. Parents come before children, which is the
order tables are defined and loaded in.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """A table's declared shape: columns in order, primary key, string widths
    (in characters) and foreign keys ``column -> (parent table, parent key)``."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str
    widths: dict[str, int] = field(default_factory=dict)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def string_columns(self) -> list[str]:
        return [c for c, t in self.columns if isinstance(t, T.StringType)]

    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t.simpleString()}" for c, t in self.columns)


ID = T.LongType()
INT = T.IntegerType()
STR = T.StringType()

# Declared string widths of the registry schema, in characters.
PLATE_WIDTH = 20
LINE_VERSION_WIDTH = 100
NAME_WIDTH = 255


def _lookup(name: str, key: str, label: str, width: int = NAME_WIDTH, **fks) -> TableSpec:
    extra = tuple((c, ID) for c in fks)
    return TableSpec(
        name=name,
        columns=((key, ID),) + extra + ((label, STR),),
        key=key,
        widths={label: width},
        foreign_keys=dict(fks),
    )


VEHICLE_CLASSES = _lookup("vehicle_classes", "vehicle_class_id", "vehicle_class")
BODY_TYPES = _lookup("body_types", "body_type_id", "body_type")
CITIES = _lookup("cities", "city_id", "city_name")
BRANDS = _lookup("brands", "brand_id", "brand_name")
LINES = _lookup(
    "lines_name", "line_id", "line_name", LINE_VERSION_WIDTH, brand_id=("brands", "brand_id")
)
VERSIONS = _lookup(
    "versions", "version_id", "version_name", LINE_VERSION_WIDTH,
    line_id=("lines_name", "line_id"),
)
VEHICLE_STATUSES = _lookup("vehicle_statuses", "vehicle_status_id", "vehicle_status")
SERVICE_MODE = _lookup("service_mode", "service_mode_id", "service_mode")

VEHICLES = TableSpec(
    name="vehicles",
    columns=(
        ("vehicle_id", ID),
        ("brand_id", ID),
        ("line_id", ID),
        ("version_id", ID),
        ("vehicle_class_id", ID),
        ("body_type_id", ID),
        ("registration_date", T.DateType()),
        ("plate_number", STR),
        ("vehicle_status_id", ID),
        ("service_mode_id", ID),
        ("city_id", ID),
        ("model_year", INT),
        ("engine_displacement_cc", INT),
        ("num_doors", INT),
    ),
    key="vehicle_id",
    widths={"plate_number": PLATE_WIDTH},
    foreign_keys={
        "brand_id": ("brands", "brand_id"),
        "line_id": ("lines_name", "line_id"),
        "version_id": ("versions", "version_id"),
        "vehicle_class_id": ("vehicle_classes", "vehicle_class_id"),
        "body_type_id": ("body_types", "body_type_id"),
        "vehicle_status_id": ("vehicle_statuses", "vehicle_status_id"),
        "service_mode_id": ("service_mode", "service_mode_id"),
        "city_id": ("cities", "city_id"),
    },
)

# Parents before children: the order of definition and loading.
REGISTRY: dict[str, TableSpec] = {
    s.name: s
    for s in (
        VEHICLE_CLASSES,
        BODY_TYPES,
        CITIES,
        BRANDS,
        LINES,
        VERSIONS,
        VEHICLE_STATUSES,
        SERVICE_MODE,
        VEHICLES,
    )
}

LOOKUP_NAMES = [n for n in REGISTRY if n != "vehicles"]
VEHICLE_COLUMNS = VEHICLES.column_names
