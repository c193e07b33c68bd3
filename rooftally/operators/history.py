"""Listing version history and relisting detection."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.dates import date_to_day_index
from rooftally.functions.text import normalize_words
from rooftally.operators.records import select_typed
from rooftally.plans.running import OrderedGroups
from rooftally.plans.shapes import union_by_name, with_columns_once

# The key of a listing's state on a change date, and the columns tracked for changes between states.
STATE_KEY = ("listing_key", "changed_at")
TRACKED_COLUMNS = ("mls_status", "list_price")

MAX_DAYS_OFF_MARKET = 90


def assign_version_numbers(states: DataFrame) -> DataFrame:
    """Deduplicate by listing and ``changed_at``, keeping the highest ``row_id``, and number each listing's versions.

    ``opens_version`` is true for a listing's first row and whenever status or price differs from the previous row.
    Every row gets its ``version_number`` and ``valid_to``, the start date of the next version.
    """
    latest_state = F.max(F.struct("row_id", *TRACKED_COLUMNS)).alias("state")
    deduplicated = (
        states.groupBy(*STATE_KEY).agg(latest_state).select(*STATE_KEY, "state.*")
    )
    listing_groups = OrderedGroups.of(
        deduplicated, ["listing_key"], ["changed_at"]
    ).with_nearest("before", F.struct(*TRACKED_COLUMNS))
    flagged = listing_groups.frame.withColumn(
        "opens_version", ~F.struct(*TRACKED_COLUMNS).eqNullSafe(F.col("before"))
    )
    is_new_version = F.col("opens_version")
    return (
        replace(listing_groups, frame=flagged.drop("before"))
        .with_totals_before({"version_number": is_new_version.cast("int")})
        .with_nearest(
            "valid_to", F.when(is_new_version, F.col("changed_at")), later=True
        )
        .rows()
        .withColumn(
            "version_number",
            F.col("version_number").cast("int") + is_new_version.cast("int"),
        )
    )


def relisting_spells(
    listings: DataFrame, sales: DataFrame, max_gap_days: int = MAX_DAYS_OFF_MARKET
) -> DataFrame:
    """Sessionise each home's listings into spells, exposing the days on market and price cuts hidden by relisting.

    Each listing key is deduplicated to its last sold row (a sale), or else its last listing row. A listing continues
    the previous listing's spell if that did not sell and had been off the market for at most ``max_gap_days`` days.
    """
    home_keys = ["postal_code", "address"]
    detail_columns = ["listing_contract_date", "days_on_market", "original_list_price"]
    shared_columns = [
        "listing_key",
        "row_id",
        "postal_code",
        "unparsed_address",
        *detail_columns,
    ]
    combined = union_by_name(
        [
            select_typed(listings, *shared_columns).withColumn("sold", F.lit(False)),
            select_typed(sales, *shared_columns, "close_price").withColumn(
                "sold", F.lit(True)
            ),
        ]
    )
    deduplicated = (
        with_columns_once(
            combined.filter("days_on_market >= 0"),
            {"address": normalize_words("unparsed_address")},
        )
        .dropna(subset=["listing_key", "listing_contract_date", *home_keys])
        .groupBy("listing_key")
        .agg(
            F.max(
                F.struct("sold", "row_id", *home_keys, *detail_columns, "close_price")
            ).alias("listing")
        )
        .select("listing_key", "listing.*")
        .withColumn("day", date_to_day_index("listing_contract_date"))
    )
    order_by = ["listing_contract_date", "listing_key"]
    new_spell_flag = F.expr(
        f"IF(NOT before.sold AND day - before.day <= before.days_on_market + {max_gap_days}, 0, 1)"
    )
    sessionised = (
        OrderedGroups.of(deduplicated, home_keys, order_by)
        .with_nearest("before", F.struct("sold", "day", "days_on_market"))
        .with_totals_before({"spells_before": new_spell_flag})
        .rows()
    )
    spells = sessionised.groupBy(
        *home_keys, F.col("spells_before") + new_spell_flag
    ).agg(
        F.min(F.struct(*order_by, "original_list_price")).alias("opening"),
        F.max(F.struct(*order_by, "sold", "close_price")).alias("closing"),
        F.count("*").alias("listing_count"),
        F.sum("days_on_market").alias("cumulative_days_on_market"),
    )
    close_price = "closing.close_price"
    first_list_price = "opening.original_list_price"
    return spells.selectExpr(
        "opening.listing_key AS first_listing_key",
        "closing.listing_key AS last_listing_key",
        "listing_count",
        "cumulative_days_on_market",
        "closing.sold",
        f"IF({close_price} > 0 AND {first_list_price} > 0, {close_price} / {first_list_price}, NULL) AS close_to_first_list_ratio",
    )
