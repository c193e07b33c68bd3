"""Supply and demand metrics: new listings, closings and active inventory.

Listings and sales are matched on ``listing_key``. Where possible they are unioned and aggregated
rather than joined, so skewed keys are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import (
    elapsed_days,
    format_month_index,
    date_to_month_index,
    parse_month_index,
    year_month,
)
from rooftally.functions.numbers import percent, positive_or_null, safe_divide
from rooftally.operators.records import select_typed
from rooftally.plans.checkpoints import materialise
from rooftally.plans.joins import lookup
from rooftally.plans.quantiles import median, summarise
from rooftally.plans.running import OrderedGroups
from rooftally.plans.shapes import explode_records, union_by_name
from rooftally.schema import COUNTY

HORIZONS = (7, 14, 30, 60, 90, 180)


def listings_versus_closings(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Count distinct new listings and distinct closings by county and month."""
    monthly_counts = union_by_name(
        [
            _count_distinct_keys(listings, "listing_contract_date", "new_listings"),
            _count_distinct_keys(sales, "close_date", "closings"),
        ]
    )
    totals = _monthly_totals(monthly_counts, "new_listings", "closings")
    return totals.withColumn(
        "closings_per_listing", safe_divide("closings", "new_listings")
    )


def listing_conversion(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the conversion rate and median days to close of new listings, by county and listing month."""
    dated_listings = _select_keyed_records(
        listings, "row_id", COUNTY, "listing_contract_date"
    ).dropna(subset="listing_contract_date")
    first_listings = materialise(
        dated_listings.groupBy("listing_key")
        .agg(_first_listing())
        .select("listing_key", "first.*")
    )

    matched_sales = lookup(
        _select_keyed_records(sales, "row_id", "close_date"),
        first_listings,
        ["listing_key"],
        "inner",
    ).filter("close_date >= listing_contract_date")
    closings = matched_sales.groupBy(*first_listings.frame.columns).agg(
        F.min(elapsed_days("listing_contract_date", "close_date")).alias("days")
    )
    # Every listing has one row with null `days`; closed listings have a second row with `days` set.
    events = union_by_name([first_listings.frame, closings]).select(
        COUNTY, year_month("listing_contract_date").alias("listing_month"), "days"
    )
    listed_count = F.count_if(F.isnull("days"))
    closed_count = F.count("days")
    measures = {
        "listings": listed_count,
        "closed_listings": closed_count,
        "closed_percent": percent(closed_count, listed_count),
        "median_days_to_close": median("days"),
    }
    return summarise(events, [COUNTY, "listing_month"], measures)


def price_cut_activity(listings: DataFrame) -> DataFrame:
    """Compute the frequency and median size of price cuts on new listings, by county and listing month.

    A listing's price cut is measured from the original list price of its first record to its minimum list price.
    """
    records = _select_keyed_records(
        listings,
        "row_id",
        COUNTY,
        "listing_contract_date",
        "original_list_price",
        "list_price",
    )
    valid_records = records.filter(
        "listing_contract_date IS NOT NULL AND original_list_price > 0 AND list_price > 0"
    )
    price_cuts = valid_records.groupBy("listing_key").agg(
        _first_listing(),
        F.expr(
            "100 * (1 - min(list_price) / min_by(original_list_price, row_id)) AS cut"
        ),
    )
    month = year_month("first.listing_contract_date").alias("listing_month")
    cohorts = price_cuts.select(
        f"first.{COUNTY}", month, positive_or_null("cut").alias("cut")
    )
    measures = {
        "listings": F.count("*"),
        "reduced_listings": F.count("cut"),
        "reduced_percent": percent(F.count("cut"), F.count("*")),
        "median_cut_percent": median("cut"),
    }
    return summarise(cohorts, [COUNTY, "listing_month"], measures)


def month_end_inventory(
    listings: DataFrame, sales: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Compute month-end active listings and months of supply for each county.

    A listing goes off market at the earliest of a change to a non-Active status, an accepted offer or a
    closing.
    """
    listing_records = _select_keyed_records(
        listings,
        "row_id",
        COUNTY,
        "mls_status",
        "listing_contract_date",
        "contract_status_change_date",
    )
    sale_records = _select_keyed_records(sales, "purchase_contract_date", "close_date")
    events = union_by_name(
        [
            listing_records.withColumn(
                "ended",
                F.expr("IF(mls_status != 'Active', contract_status_change_date, NULL)"),
            ),
            sale_records.withColumn(
                "ended", F.least("purchase_contract_date", "close_date")
            ),
        ]
    )
    lifecycles = events.groupBy("listing_key").agg(
        _first_listing(), F.min("ended").alias("ended")
    )
    start = F.greatest(
        date_to_month_index("first.listing_contract_date"),
        F.lit(parse_month_index(first_month)),
    )
    end = F.least(
        date_to_month_index("ended") - 1, F.lit(parse_month_index(last_month))
    )
    intervals = (
        lifecycles.dropna(subset="first")
        .groupBy(f"first.{COUNTY}", start.alias("start"), end.alias("end"))
        .count()
    )
    active_counts = intervals.filter("start <= end").selectExpr(
        COUNTY, "explode(sequence(start, end)) AS month", "count AS active_listings"
    )
    monthly_counts = union_by_name(
        [active_counts, _count_distinct_keys(sales, "close_date", "closings")]
    )
    totals = _monthly_totals(monthly_counts, "active_listings", "closings").filter(
        "active_listings > 0"
    )
    return totals.withColumn(
        "months_of_supply", safe_divide("active_listings", "closings")
    )


def time_on_market_survival(
    listings: DataFrame, sales: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the Kaplan-Meier share of each county's homes still unsold after each horizon, in days.

    A listing's latest sale record is its event; if it has none, it is censored at its latest listing record.
    """
    records = union_by_name(
        _select_keyed_records(feed, "row_id", COUNTY, "days_on_market").withColumn(
            "sold", F.lit(is_sold)
        )
        for feed, is_sold in ((listings, False), (sales, True))
    )
    homes = (
        records.filter("days_on_market >= 0")
        .groupBy("listing_key")
        .agg(F.max(F.struct("sold", "row_id", COUNTY, "days_on_market")).alias("home"))
        .select("home.*")
    )
    # Durations past the last horizon are equivalent. Fractional values still leave per-county cardinality unbounded.
    duration = F.least("days_on_market", F.lit(max(horizons) + 1)).alias("duration")
    duration_counts = homes.groupBy(COUNTY, duration).agg(
        F.count("*").alias("homes"), F.count_if("sold").alias("sales")
    )
    counties = OrderedGroups.of(
        duration_counts, [COUNTY], [F.desc("duration")]
    ).with_totals_before({"longer": F.col("homes")})

    def build_horizon_measures(horizon: int) -> dict[str, Column]:
        return {
            "horizon_days": F.lit(horizon),
            "at_risk": F.expr(f"sum(IF(duration >= {horizon}, homes, 0))"),
            "sold_by_then": F.expr(f"sum(IF(duration <= {horizon}, sales, 0))"),
            "unsold_share": F.product(
                F.expr(f"IF(duration <= {horizon}, 1 - sales / (homes + longer), 1)")
            ),
        }

    return (
        counties.rows()
        .groupBy(COUNTY)
        .agg(explode_records(map(build_horizon_measures, horizons)))
    )


def _select_keyed_records(records: DataFrame, *columns: str) -> DataFrame:
    return select_typed(
        records.filter("listing_key IS NOT NULL"), "listing_key", *columns
    )


def _first_listing() -> Column:
    """Build the ``first`` aggregate: the county and date of a key's first row that has a listing date."""
    sort_key = F.when(F.isnotnull("listing_contract_date"), F.col("row_id"))
    return F.min_by(F.struct(COUNTY, "listing_contract_date"), sort_key).alias("first")


def _count_distinct_keys(records: DataFrame, date_column: str, alias: str) -> DataFrame:
    dated_records = _select_keyed_records(records, COUNTY, date_column).dropna(
        subset=date_column
    )
    return dated_records.groupBy(
        COUNTY, date_to_month_index(date_column).alias("month")
    ).agg(F.countDistinct("listing_key").alias(alias))


def _monthly_totals(df: DataFrame, *count_columns: str) -> DataFrame:
    grouped = df.groupBy(COUNTY, format_month_index(F.col("month")).alias("year_month"))
    return grouped.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    )
