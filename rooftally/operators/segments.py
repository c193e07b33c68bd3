"""Market segment aggregations: sales volume, price and time to sell by location, property type, office or district."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.plans.checkpoints import Stored, materialise
from rooftally.plans.joins import lookup
from rooftally.plans.quantiles import Quantile, median, summarise
from rooftally.plans.shapes import explode_records, top_per_group
from rooftally.schema import COUNTY, DISTRICT

# Maps each measure to its source column. Transactions count rows with a non-null listing key, including duplicates.
MEASURE_SOURCE_COLUMNS = {
    "transactions": "listing_key",
    "median_close_price": "close_price",
    "average_close_price": "close_price",
    "median_price_ratio": "price_ratio",
    "median_close_to_original_list_ratio": "close_to_original_list_ratio",
    "median_ppsf": "price_per_sqft",
    "median_days_on_market": "days_on_market",
    "median_listing_to_contract_days": "listing_to_contract_days",
    "median_contract_to_close_days": "contract_to_close_days",
}

_KEY_COLUMNS = ("key_1", "key_2")
_GROUP_KEYS = ("segment", *_KEY_COLUMNS)


@dataclass(frozen=True)
class Segment:
    """A segment definition: one or two grouping columns and the measures to compute for each group."""

    keys: tuple[str, ...]
    measures: tuple[str, ...] = tuple(MEASURE_SOURCE_COLUMNS)
    keeps_null_key: bool = True


SEGMENTS = {
    "county": Segment((COUNTY,)),
    "property": Segment(("property_type", "property_sub_type")),
    "area": Segment((COUNTY, "mls_area_major")),
    "list_office": Segment(("list_office_name",)),
    "buyer_office": Segment(("buyer_office_name",)),
    "office_pair": Segment(("list_office_name", "buyer_office_name")),
    "district": Segment((DISTRICT,)),
}

_VOLUME_MEASURES = ("transactions", "median_close_price")
_PPSF_AND_DOM_MEASURES = ("median_ppsf", "median_days_on_market")
STRICT_SEGMENTS = {
    "county": Segment(
        (COUNTY,),
        (
            *_VOLUME_MEASURES,
            "average_close_price",
            *_PPSF_AND_DOM_MEASURES,
            "median_price_ratio",
        ),
        keeps_null_key=False,
    ),
    "property": Segment(
        SEGMENTS["property"].keys, (*_VOLUME_MEASURES, *_PPSF_AND_DOM_MEASURES)
    ),
    "area": Segment(
        SEGMENTS["area"].keys, (*_VOLUME_MEASURES, *_PPSF_AND_DOM_MEASURES)
    ),
    "office_pair": Segment(
        SEGMENTS["office_pair"].keys,
        (*_VOLUME_MEASURES, "median_price_ratio", "median_days_on_market"),
    ),
    "district": Segment((DISTRICT,), (*_VOLUME_MEASURES, *_PPSF_AND_DOM_MEASURES)),
}


def segment_summary(
    features: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = tuple(MEASURE_SOURCE_COLUMNS),
) -> DataFrame:
    """Aggregate sales with derived metrics by ``keys``. Null keys form their own groups."""
    return summarise(
        _select_measure_inputs(features, keys, measures), keys, _aggregates(measures)
    )


def segment_summaries(
    features: DataFrame, segments: Mapping[str, Segment]
) -> DataFrame:
    """Aggregate multiple segments in a single scan, returning rows of ``(segment, key_1, key_2, measures...)``.

    Measures that a segment does not request are null in its rows.
    """
    measures = list(
        dict.fromkeys(
            name for segment in segments.values() for name in segment.measures
        )
    )
    summaries = summarise(
        _stack_segments(features, segments, measures),
        _GROUP_KEYS,
        _aggregates(measures),
    )

    def mask_unrequested(measure: str) -> Column:
        requesting_segments = [
            name for name, segment in segments.items() if measure in segment.measures
        ]
        return F.when(F.col("segment").isin(requesting_segments), F.col(measure))

    return summaries.withColumns(
        {measure: mask_unrequested(measure) for measure in measures}
    )


def select_segment(summaries: DataFrame, name: str, segment: Segment) -> DataFrame:
    """Select one segment from :func:`segment_summaries` and restore its key column names."""
    keys = (
        F.col(generic_key).alias(key)
        for generic_key, key in zip(_KEY_COLUMNS, segment.keys)
    )
    return summaries.filter(F.col("segment") == name).select(*keys, *segment.measures)


def sort_by_transactions(summary: DataFrame) -> DataFrame:
    """Sort a summary by descending transaction count, breaking ties by its keys with nulls last."""
    return summary.orderBy(
        *_transaction_sort_order(
            [name for name in summary.columns if name not in MEASURE_SOURCE_COLUMNS]
        )
    )


def top_segments(
    features: DataFrame, segments: Mapping[str, Segment], top_n: int = 10
) -> DataFrame:
    """Return each segment's top groups by transaction count. Medians are computed only for those groups."""
    stacked = _stack_segments(features, segments, _VOLUME_MEASURES)
    transaction_counts = stacked.frame.groupBy(*_GROUP_KEYS).agg(
        F.count("listing_key").alias("transactions")
    )
    top_groups = top_per_group(
        transaction_counts,
        ["segment"],
        _transaction_sort_order(_KEY_COLUMNS),
        top_n,
        "segment_rank",
    )
    top_group_sales = stacked.derive(
        lookup(stacked.frame, top_groups, _GROUP_KEYS, "inner")
    )
    keys = ["segment", "segment_rank", *_KEY_COLUMNS, "transactions"]
    return summarise(
        top_group_sales, keys, {"median_close_price": median("close_price")}
    )


def _transaction_sort_order(keys: Sequence[str]) -> list[Column]:
    return [F.desc("transactions"), *map(F.asc_nulls_last, keys)]


def _aggregates(measures: Sequence[str]) -> dict[str, Column | Quantile]:
    agg_functions = {"transactions": F.count, "average_close_price": F.avg}
    return {
        name: agg_functions.get(name, median)(MEASURE_SOURCE_COLUMNS[name])
        for name in measures
    }


def _select_measure_inputs(
    features: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Select only the keys and measure inputs, reducing ``listing_key`` to a presence flag unless grouping by it."""
    if "listing_key" not in keys:
        features = features.withColumn(
            "listing_key", F.when(F.isnotnull("listing_key"), True)
        )
    return features.select(
        *dict.fromkeys([*keys, *(MEASURE_SOURCE_COLUMNS[name] for name in measures)])
    )


def _stack_segments(
    features: DataFrame, segments: Mapping[str, Segment], measures: Sequence[str]
) -> Stored:
    """Explode each sale into one row per segment with that segment's keys. Only the unexploded rows are materialised."""

    def build_group_keys(name: str) -> dict[str, Column]:
        keys = [F.col(key).cast("string") for key in segments[name].keys]
        return {
            "segment": F.lit(name),
            **dict(zip(_KEY_COLUMNS, [*keys, F.lit(None).cast("string")])),
        }

    sales = materialise(
        _select_measure_inputs(
            features,
            [key for segment in segments.values() for key in segment.keys],
            measures,
        )
    )
    stacked = sales.frame.select("*", explode_records(map(build_group_keys, segments)))
    non_null_key_segments = [
        name for name, segment in segments.items() if not segment.keeps_null_key
    ]
    return sales.derive(
        stacked.filter(
            F.isnotnull("key_1") | ~F.col("segment").isin(non_null_key_segments)
        ),
        len(segments),
    )
