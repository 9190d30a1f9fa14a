"""Column names, types and the dashboard selection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The sales record as stored: name and Spark type of every column, in table order.
SALES_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("model", T.StringType()),
    ("year", T.IntegerType()),
    ("region_id", T.IntegerType()),
    ("color_id", T.IntegerType()),
    ("fuel_type_id", T.IntegerType()),
    ("transmission_id", T.IntegerType()),
    ("sales_class_id", T.IntegerType()),
    ("engine_size_l", T.DoubleType()),
    ("mileage_km", T.LongType()),
    ("price_usd", T.DecimalType(18, 2)),
    ("sales_volume", T.LongType()),
    ("loaded_at", T.TimestampType()),
)
SALES_COLUMNS: tuple[str, ...] = tuple(name for name, _ in SALES_FIELDS)
SALES_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SALES_FIELDS])

PRICE_TYPE = T.DecimalType(18, 2)
REVENUE_TYPE = T.DecimalType(38, 2)


@dataclass(frozen=True)
class Dimension:
    """A label-first lookup and the sales column that references it."""

    name: str  # dimension name; also the label column of its lookup
    table: str  # lookup table name
    foreign_key: str  # column of the sales records holding the id


DIMENSIONS: dict[str, Dimension] = {
    d.name: d
    for d in (
        Dimension("region", "region_lookup", "region_id"),
        Dimension("color", "color_lookup", "color_id"),
        Dimension("fuel_type", "fuel_type_lookup", "fuel_type_id"),
        Dimension("transmission", "transmission_lookup", "transmission_id"),
        Dimension("sales_class", "sales_class_lookup", "sales_class_id"),
    )
}

# The three dimensions a selection can filter on, in the order the dashboard applies them.
FILTER_DIMENSIONS: tuple[str, ...] = ("region", "transmission", "sales_class")

# Source header of each sales column in dealer CSV extracts.
SOURCE_HEADERS: dict[str, str] = {
    "Model": "model",
    "Year": "year",
    "Region": "region_id",
    "Color": "color_id",
    "Fuel_Type": "fuel_type_id",
    "Engine_Size_L": "engine_size_l",
    "Mileage_KM": "mileage_km",
    "Price_USD": "price_usd",
    "Sales_Volume": "sales_volume",
    "Sales_Classification": "sales_class_id",
    "Transmission": "transmission_id",
}

EVERY_LABEL = None  # a label filter of None selects every label of the lookup


@dataclass(frozen=True)
class Selection:
    """What a dashboard user picked.

    models: None means every model; an empty tuple selects nothing.
    regions, transmissions, sales_classes: None selects every label of the lookup (so rows
    whose id is null or matches no lookup row drop out); an empty tuple applies no filter;
    otherwise the row's id must equal the id of one of the listed labels.
    year_from, year_to: inclusive range; both None means the whole span (any non-null year).
    """

    models: tuple[str, ...] | None = None
    regions: tuple[str, ...] | None = EVERY_LABEL
    transmissions: tuple[str, ...] | None = EVERY_LABEL
    sales_classes: tuple[str, ...] | None = EVERY_LABEL
    year_from: int | None = None
    year_to: int | None = None

    def labels(self, dimension: str) -> tuple[str, ...] | None:
        return {
            "region": self.regions,
            "transmission": self.transmissions,
            "sales_class": self.sales_classes,
        }[dimension]


DEFAULT_SELECTION = Selection()
