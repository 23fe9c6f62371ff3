"""A registry folder with few rows, for results worked out by hand."""

import datetime as dt
import tempfile

from carwash.schema import REGISTRY, VEHICLE_COLUMNS

LOOKUPS = {
    "vehicle_classes": [(1, "Motorcycle"), (2, "Car"), (3, "Pickup"), (4, "Truck"), (5, "Bus")],
    "body_types": [(1, "Naked"), (2, "Sedan"), (3, "SUV")],
    "cities": [(1, "Bogotá"), (2, "Cali")],
    "brands": [(1, "Mazda"), (2, "Kenworth"), (3, "MAZDA")],
    "lines_name": [(1, 1, "Allegro"), (2, 2, "T800"), (3, 1, "Demio")],
    "versions": [(1, 1, "LX"), (2, 2, "Full"), (3, 3, "LX")],
    "vehicle_statuses": [(1, "Active")],
    "service_mode": [(1, "Private")],
}
DEFAULTS = dict(
    brand_id=1, line_id=1, version_id=1, vehicle_class_id=2, body_type_id=2, registration_date=dt.date(2020, 5, 1),
    plate_number="AAA111", vehicle_status_id=1, service_mode_id=1, city_id=1, model_year=2020,
    engine_displacement_cc=1600, num_doors=4,
)


def vehicles(rows):
    """Tuples of all columns from dicts with some; ids count up from 1."""
    return [tuple({"vehicle_id": i, **DEFAULTS, **r}[c] for c in VEHICLE_COLUMNS) for i, r in enumerate(rows, 1)]


def registry_folder(spark, rows, **lookups) -> str:
    """Write ``rows`` (dicts) as vehicles beside the lookups above, and return the folder."""
    folder = tempfile.mkdtemp(prefix="carwash-small-")
    for name, spec in REGISTRY.items():
        data = vehicles(rows) if name == "vehicles" else lookups.get(name, LOOKUPS.get(name))
        spark.createDataFrame(data, spec.struct).write.parquet(f"{folder}/{name}.parquet")
    return folder
