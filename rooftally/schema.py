"""Column names and types for the listing service feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SOLD = "sold"
LISTING = "listing"
FEEDS = (SOLD, LISTING)

COUNTY = "county_or_parish"
DISTRICT = "unified_school_district"
RATE = "rate_30yr_fixed"

# Lineage columns are added at ingestion and excluded from profiles and column counts.
LANDING_TYPES = {
    "row_id": LongType(),
    "source_file": StringType(),
    "landed_at": TimestampNTZType(),
}
LINEAGE_COLUMNS = (*LANDING_TYPES, "file_month")

DESCRIPTIVE_COLUMNS = (
    "listing_key",
    "property_type",
    "property_sub_type",
    "county_or_parish",
    "city",
    "state_or_province",
    "postal_code",
    "mls_area_major",
    "unparsed_address",
)

DATE_COLUMNS = (
    "close_date",
    "purchase_contract_date",
    "listing_contract_date",
    "contract_status_change_date",
)

# Prices, sizes and counts whose distribution is profiled.
PROFILED_FIELDS = (
    "close_price",
    "list_price",
    "original_list_price",
    "living_area",
    "lot_size_acres",
    "bedrooms_total",
    "bathrooms_total_integer",
    "days_on_market",
    "year_built",
)
COORDINATES = ("latitude", "longitude")
NUMBER_COLUMNS = (*PROFILED_FIELDS, *COORDINATES)

# Fields used for summary reports and outlier detection.
KEY_FIELDS = ("close_price", "living_area", "days_on_market")

# Numeric columns added by upstream stages. They are read back as strings when a stage is stored as CSV.
DERIVED_NUMBER_COLUMNS = (
    RATE,
    "price_ratio",
    "close_to_original_list_ratio",
    "price_per_sqft",
)

# Agent, office, manually entered school, source system and commission columns. Excluded from the cleaned dataset.
METADATA_COLUMNS = (
    "buyer_agent_aor",
    "list_agent_aor",
    "list_agent_email",
    "list_agent_first_name",
    "list_agent_last_name",
    "list_agent_full_name",
    "co_list_agent_first_name",
    "co_list_agent_last_name",
    "buyer_agent_mls_id",
    "buyer_agent_first_name",
    "buyer_agent_last_name",
    "co_buyer_agent_first_name",
    "list_office_name",
    "buyer_office_name",
    "co_list_office_name",
    "buyer_office_aor",
    "elementary_school",
    "elementary_school_district",
    "middle_or_junior_school",
    "middle_or_junior_school_district",
    "high_school",
    "high_school_district",
    "originating_system_name",
    "originating_system_sub_name",
    "buyer_agency_compensation_type",
    "buyer_agency_compensation",
)

# Flags that mark imputed coordinates in revised files.
FILL_MARKERS = ("lonfilled", "latfilled")

SOLD_COLUMNS = (
    *DESCRIPTIVE_COLUMNS,
    *DATE_COLUMNS,
    *NUMBER_COLUMNS,
    *METADATA_COLUMNS,
    "public_remarks",
)


def landed_schema(*columns: str) -> StructType:
    """Build a landing table schema for the given columns. All source columns are strings."""
    return StructType(
        [StructField(name, LANDING_TYPES.get(name, StringType())) for name in columns]
    )


def data_columns(df: DataFrame) -> list[str]:
    """Return the column names of ``df``, excluding lineage columns."""
    return [name for name in df.columns if name not in LINEAGE_COLUMNS]
