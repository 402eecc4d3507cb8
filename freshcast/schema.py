"""Declared schemas and column names shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Sales line fields in upload (CSV) order, with their types.
SALES_FIELDS: list[tuple[str, T.DataType]] = [
    ("week", T.IntegerType()),
    ("depot_id", T.LongType()),
    ("channel_id", T.LongType()),
    ("route_id", T.LongType()),
    ("client_id", T.LongType()),
    ("product_id", T.LongType()),
    ("sale_units", T.LongType()),
    ("sale_amount", T.DoubleType()),
    ("return_units", T.LongType()),
    ("return_amount", T.DoubleType()),
    ("demand", T.LongType()),
]
SALES_COLUMNS = [name for name, _ in SALES_FIELDS]

# The header line of an uploaded sales CSV file.
SALES_CSV_HEADER = "week,depot,channel,route,client,product,units,amount,returned_units,returned_amount,demand"

DELIVERY_COLUMNS = ["line_id"] + SALES_COLUMNS + ["received_at"]

REQUEST_COLUMNS = ["id", "week", "depot_id", "channel_id", "route_id", "client_id", "product_id"]

# One element of a client basket: a sales line without week, client and route.
BASKET_FIELDS = ["depot_id", "channel_id", "product_id", "sale_units", "sale_amount",
                 "return_units", "return_amount", "demand"]
BASKET_ELEMENT = T.StructType([T.StructField(n, t) for n, t in SALES_FIELDS if n in BASKET_FIELDS])

DEFAULT_REL_PRODUCTS = 3
DEFAULT_REL_DEPOTS = 1


def slot_feature_columns(slot: int, rel_products: int = DEFAULT_REL_PRODUCTS,
                         rel_depots: int = DEFAULT_REL_DEPOTS) -> list[str]:
    """The six (by default) feature names of one history slot, in table order."""
    cols = [f"h{slot}_product"]
    cols += [f"h{slot}_rel_product_{k}" for k in range(1, rel_products + 1)]
    cols += [f"h{slot}_depot"]
    cols += [f"h{slot}_rel_depot_{k}" for k in range(1, rel_depots + 1)]
    return cols


def feature_columns(n_slots: int = 5, rel_products: int = DEFAULT_REL_PRODUCTS,
                    rel_depots: int = DEFAULT_REL_DEPOTS) -> list[str]:
    """All feature names in table order: slot blocks, then the two popularities."""
    cols: list[str] = []
    for slot in range(1, n_slots + 1):
        cols += slot_feature_columns(slot, rel_products, rel_depots)
    return cols + ["product_popularity", "depot_popularity"]


FEATURE_COLUMNS = feature_columns()

HORIZON_NEXT_WEEK = "next_week"
HORIZON_TWO_WEEKS = "two_weeks"

# Legacy text folders of feature tables, by horizon and by scored week.
TRAINING_FOLDERS = {"week34567to8Formated": HORIZON_NEXT_WEEK, "week34567to9Formated": HORIZON_TWO_WEEKS}
SCORING_FOLDERS = {"week56789to10Formated": 10, "week56789to11Formated": 11}

# The forecast file's header columns.
FORECAST_CSV_COLUMNS = ("id", "Demanda_uni_equil")
