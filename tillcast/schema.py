"""Table schemas and the column roles used in the analysis."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SEED = 42

DIMENSIONS = ("city", "brand", "service_type")
MEASURES = tuple(f"x{number}" for number in range(1, 201))
SERVICE_TYPES = ("delivery", "dine_in", "drive_thru", "food_court", "kiosk")

# Column names as they appear in the header of a CSV export.
EXPORT_HEADER = (
    "Revenue",
    "City",
    "Brand",
    "Type",
    "OpenDate",
    *(name.upper() for name in MEASURES),
)

_REVENUE_FIELD = StructField("revenue", DoubleType())
_CATEGORY_FIELDS = [StructField(name, StringType()) for name in DIMENSIONS]
_ATTRIBUTE_FIELDS = [
    *_CATEGORY_FIELDS,
    StructField("open_date", StringType()),
    *(StructField(name, DoubleType()) for name in MEASURES),
]

RECORD_SCHEMA = StructType([_REVENUE_FIELD, *_ATTRIBUTE_FIELDS])
DATA_COLUMNS = tuple(RECORD_SCHEMA.names)

TABLE_SCHEMAS = {
    "restaurants": StructType(
        [StructField("record_id", LongType()), _REVENUE_FIELD, *_ATTRIBUTE_FIELDS]
    ),
    "planned_restaurants": StructType(
        [StructField("plan_id", LongType()), *_ATTRIBUTE_FIELDS]
    ),
    "export_lines": StructType(
        [
            StructField("line_id", LongType()),
            StructField("file_name", StringType()),
            StructField("line_no", LongType()),
            StructField("line_text", StringType()),
        ]
    ),
    "revenue_forecasts": StructType(
        [
            StructField("forecast_id", LongType()),
            StructField("model_name", StringType()),
            StructField("booked_at", TimestampNTZType()),
            *_CATEGORY_FIELDS,
            _REVENUE_FIELD,
            StructField("prediction", DoubleType()),
        ]
    ),
}


@dataclass(frozen=True)
class Roles:
    """The key, label and feature columns of a dataset. The defaults match the restaurants table."""

    key: str = "record_id"
    label: str = "revenue"
    dimensions: tuple[str, ...] = DIMENSIONS
    date: str = "open_date"
    measures: tuple[str, ...] = MEASURES


RESTAURANT_ROLES = Roles()
