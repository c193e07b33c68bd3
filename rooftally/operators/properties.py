"""Repeat-sale pairing and property record linkage across listings and sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.functions.dates import date_to_day_index
from rooftally.functions.text import normalize_words
from rooftally.operators.records import select_typed
from rooftally.plans.checkpoints import checkpoint
from rooftally.plans.components import connected_components
from rooftally.plans.joins import lookup
from rooftally.plans.shapes import union_by_name, with_columns_once
from rooftally.schema import LISTING, SOLD


def filter_addressed_sales(sales: DataFrame) -> DataFrame:
    """Return sales with a close date, a positive price, a postal code and a normalized ``address``."""
    typed_sales = select_typed(
        sales, "row_id", "postal_code", "unparsed_address", "close_date", "close_price"
    )
    return with_columns_once(
        typed_sales.filter("close_price > 0"),
        {"address": normalize_words("unparsed_address")},
    ).dropna()


def with_previous_sale(sales: DataFrame, period: Column) -> DataFrame:
    """Pair each resale from :func:`filter_addressed_sales` with its ``previous`` sale and add ``resale_ratio``.

    Rows are deduplicated by address and ``period``, keeping the last reported. This happens before the window,
    so each window partition holds at most one row per period regardless of the number of duplicates.
    """
    address_keys = ["postal_code", "address"]
    deduplicated = sales.groupBy(*address_keys, period.alias("period")).agg(
        F.max("row_id").alias("row_id"),
        F.max_by("close_price", "row_id").alias("close_price"),
    )
    previous = F.lag(F.struct("period", "row_id", "close_price")).over(
        Window.partitionBy(*address_keys).orderBy("period")
    )
    pairs = deduplicated.withColumn("previous", previous).dropna(subset="previous")
    return pairs.withColumn(
        "resale_ratio", F.col("close_price") / F.col("previous.close_price")
    )


def repeat_sale_pairs(sales: DataFrame) -> DataFrame:
    """Compute the holding period and price ratio between consecutive sales at the same address."""
    return with_previous_sale(
        filter_addressed_sales(sales), date_to_day_index("close_date")
    ).selectExpr(
        "row_id",
        "previous.row_id AS previous_row_id",
        "postal_code",
        "bigint(period - previous.period) AS holding_days",
        "resale_ratio",
    )


def link_property_records(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Group records from both feeds into properties, linking transitively on listing key and address.

    Each output row includes its property's first record, record count and distinct listing key count.
    """
    # Node IDs are prefixed with their type. Normalized addresses contain no newline, so it is a safe delimiter.
    address_node = F.concat(
        F.lit("home "), normalize_words("unparsed_address"), F.lit("\n"), "postal_code"
    )
    records = checkpoint(
        union_by_name(
            feed_df.select(
                F.lit(feed).alias("feed"),
                "row_id",
                "listing_key",
                address_node.alias("home"),
            )
            for feed, feed_df in ((LISTING, listings), (SOLD, sales))
        )
    )
    # Represent each listing key by its minimum address, so only keys with multiple addresses add graph edges.
    canonical_addresses = (
        records.dropna().groupBy("listing_key").agg(F.min("home").alias("anchor"))
    )
    node = F.expr(
        "coalesce(anchor, home, 'key ' || listing_key, feed || ' ' || row_id)"
    )
    record_nodes = checkpoint(
        lookup(records, canonical_addresses, ["listing_key"]).select(
            "feed",
            "row_id",
            "listing_key",
            node.alias("node"),
            F.nullif("home", node).alias("other_home"),
        )
    )
    edges = (
        record_nodes.dropna(subset="other_home")
        .selectExpr("node AS a", "other_home AS b")
        .distinct()
    )

    linked = lookup(record_nodes, connected_components(edges), ["node"])
    linked = checkpoint(
        linked.selectExpr(
            "feed", "row_id", "listing_key", "coalesce(component, node) AS property"
        )
    )
    first_listing_row_id = F.min(F.when(F.col("feed") == LISTING, F.col("row_id")))
    properties = linked.groupBy("property").agg(
        F.when(first_listing_row_id.isNull(), SOLD)
        .otherwise(LISTING)
        .alias("first_feed"),
        F.coalesce(first_listing_row_id, F.min("row_id")).alias("first_row_id"),
        F.count("*").alias("record_count"),
        F.countDistinct("listing_key").alias("listing_keys"),
    )
    return lookup(linked.drop("listing_key"), properties, ["property"]).drop("property")
