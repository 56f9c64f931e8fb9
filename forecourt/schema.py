"""Column names, types and keys for the tables shared across jobs."""

from typing import NamedTuple

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


class RawField(NamedTuple):
    """Mapping from a raw string column to its staged name and data type."""

    source: str
    name: str
    data_type: str


RAW_FIELDS = (
    RawField("datecrawled", "date_crawled", "timestamp_ntz"),
    RawField("datecreated", "date_created", "timestamp_ntz"),
    RawField("lastseen", "last_seen", "timestamp_ntz"),
    RawField("name", "name", "string"),
    RawField("seller", "seller", "string"),
    RawField("offertype", "offer_type", "string"),
    RawField("price", "price", MONEY_TYPE),
    RawField("abtest", "abtest", "string"),
    RawField("vehicletype", "vehicle_type", "string"),
    RawField("yearofregistration", "registration_year", "int"),
    RawField("monthofregistration", "registration_month", "int"),
    RawField("gearbox", "gearbox_raw", "string"),
    RawField("powerps", "power_ps", "int"),
    RawField("model", "model", "string"),
    RawField("brand", "brand", "string"),
    RawField("kilometer", "kilometer", "int"),
    RawField("fueltype", "fuel_type_raw", "string"),
    RawField("notrepaireddamage", "damage_status_raw", "string"),
    RawField("postalcode", "postal_code", "int"),
    RawField("lattitude", "latitude", "double"),
    RawField("longitude", "longitude", "double"),
)
RAW_COLUMNS = tuple(field.source for field in RAW_FIELDS)
RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)
FEED_SCHEMA = f"sighting_id bigint, ad_id bigint, sent_at timestamp_ntz, {RAW_SCHEMA}"

# An advert's source fields: the staged columns, with labels replacing the three German codes.
SOURCE_COLUMNS = tuple(field.name.removesuffix("_raw") for field in RAW_FIELDS)
DERIVED_COLUMNS = (
    "vehicle_age",
    "listing_days",
    "mileage_band",
    "mileage_band_sort",
    "power_band",
    "inventory_speed_segment",
    "inventory_risk_segment",
)
LISTING_COLUMNS = (*SOURCE_COLUMNS, *DERIVED_COLUMNS)

# Benchmark column name -> percentile.
QUARTILES = {"model_price_p25": 25, "model_price_median": 50, "model_price_p75": 75}

OPPORTUNITY_COLUMNS = (
    "listing_id",
    "brand",
    "model",
    "registration_year",
    "vehicle_age",
    "kilometer",
    "mileage_band",
    "mileage_band_sort",
    "gearbox",
    "fuel_type",
    "damage_status",
    "power_ps",
    "power_band",
    "price",
    *QUARTILES,
    "peer_group_size",
    "listing_days",
    "inventory_speed_segment",
    "inventory_risk_segment",
    "underpriced_flag",
    "discount_to_median_percent",
    "brand_model_key",
)

MODEL_KEYS = ("brand", "model")
PEER_KEYS = (*MODEL_KEYS, "registration_year")
ID_SORT_KEYS = ("date_crawled", "name", "price", "registration_year", "postal_code")
