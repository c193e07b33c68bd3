"""Brokerage analytics: office market share, agent rankings and office network centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.functions.numbers import percent
from rooftally.functions.text import normalize_text
from rooftally.operators.records import select_typed
from rooftally.plans.checkpoints import checkpoint
from rooftally.plans.pagerank import pagerank
from rooftally.plans.shapes import first_per_group, top_per_group, with_columns_once
from rooftally.schema import COUNTY


def office_market_share(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each county's top listing offices by sales volume, with their market shares.

    ``county_concentration`` is the Herfindahl-Hirschman index over all the county's offices, up to 10,000.
    """
    office_keys = [COUNTY, "list_office_name"]
    valid_df = select_typed(
        sales.dropna(subset=office_keys), *office_keys, "close_price"
    ).filter("close_price > 0")
    office_totals_df = checkpoint(
        valid_df.groupBy(*office_keys).agg(
            F.count("*").alias("sale_count"), F.sum("close_price").alias("sales_volume")
        )
    )
    county_totals_df = office_totals_df.groupBy(COUNTY).agg(
        F.expr("sum(sales_volume) AS county_volume"),
        F.expr(
            "try_divide(sum(pow(sales_volume, 2)), pow(sum(sales_volume), 2)) * 1e4 AS county_concentration"
        ),
    )
    top_offices_df = top_per_group(
        office_totals_df,
        [COUNTY],
        [F.desc("sales_volume"), "list_office_name"],
        top_n,
        "office_rank",
    )
    return top_offices_df.join(county_totals_df, COUNTY).select(
        COUNTY,
        "office_rank",
        "list_office_name",
        "sale_count",
        "sales_volume",
        percent("sales_volume", "county_volume").alias("share_percent"),
        "county_concentration",
    )


def top_agents(sales: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each year's top listing agents by sales volume, deduplicating each sale to its latest record."""
    dedup_keys = ["listing_key", F.when(F.isnull("listing_key"), F.col("row_id"))]
    deduplicated_df = first_per_group(sales, dedup_keys, [F.desc("row_id")])
    valid_df = select_typed(
        deduplicated_df, COUNTY, "list_agent_email", "close_date", "close_price"
    ).filter("close_price > 0")
    group_keys = {
        "close_year": F.year("close_date"),
        "agent_email": normalize_text("list_agent_email"),
    }
    agent_totals_df = (
        with_columns_once(valid_df, group_keys)
        .dropna(subset=list(group_keys))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("close_price").alias("sales_volume"),
            F.countDistinct(COUNTY).alias("counties"),
        )
    )
    top_agents_df = top_per_group(
        agent_totals_df,
        ["close_year"],
        [F.desc("sales_volume"), "agent_email"],
        top_n,
        "agent_rank",
    )
    return top_agents_df.select(
        "close_year",
        "agent_rank",
        "agent_email",
        "sale_count",
        "sales_volume",
        "counties",
    )


def office_network_rank(sales: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank for offices, treating each sale as an edge from the buyer's office to the listing office."""
    deals_df = sales.selectExpr(
        "buyer_office_name AS source", "list_office_name AS target"
    ).filter("source != target")
    edges_df = deals_df.groupBy("source", "target").agg(F.count("*").alias("weight"))
    return pagerank(edges_df, damping).toDF(
        "office_name", "deals_in", "deals_out", "score"
    )
