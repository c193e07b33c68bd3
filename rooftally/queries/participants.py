"""Queries on offices, agents and properties."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators import brokers, office_names, properties
from rooftally.operators.segments import segment_summary
from rooftally.queries import inputs
from rooftally.sources.tables import LISTING_EXTRACTS, SOLD_EXTRACTS, read_table


def office_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five listing offices and the market concentration for each county."""
    return brokers.office_market_share(inputs.read_sales(spark, data_dir))


def top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 listing agents by sales volume for each year."""
    return brokers.top_agents(inputs.read_sales(spark, data_dir))


def office_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank offices by centrality in the graph linking buyer offices to listing offices."""
    return brokers.office_network_rank(inputs.read_sales(spark, data_dir))


def resolve_office_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map office names from both feeds to canonical firm names, merging misspellings and suffix variants."""
    sold, listings = (
        read_table(spark, data_dir, name) for name in (SOLD_EXTRACTS, LISTING_EXTRACTS)
    )
    return office_names.resolve_office_names(
        office_names.office_mentions(sold, listings)
    )


def segment_firm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales by the listing office's canonical firm name."""
    name_mapping = resolve_office_names(spark, data_dir)
    sales = inputs.read_eligible_sales(spark, data_dir)
    normalized = office_names.with_canonical_offices(
        sales, name_mapping, "list_office_name"
    )
    return segment_summary(
        normalized.withColumnRenamed("list_office_name", "firm"), ["firm"]
    )


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consecutive sales of the same property, with holding period and price change."""
    return properties.repeat_sale_pairs(inputs.read_sales(spark, data_dir))


def link_property_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link listing and sale records for the same property using shared keys and addresses."""
    return properties.link_property_records(
        inputs.read_listings(spark, data_dir), inputs.read_sales(spark, data_dir)
    )
