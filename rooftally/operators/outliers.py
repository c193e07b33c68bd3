"""Interquartile range (IQR) outlier detection: values more than ``k`` IQRs below Q1 or above Q3.

Quartiles are exact and computed over all rows, including invalid ones. Nulls are never outliers.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.functions.numbers import null_to_false, percent
from rooftally.operators.cleaning import flag_invalid_numeric
from rooftally.operators.records import coerce, select_typed
from rooftally.plans.checkpoints import Stored, checkpoint, materialise
from rooftally.plans.joins import lookup
from rooftally.plans.quantiles import Quantile, describe, median, summarise
from rooftally.plans.shapes import explode_records
from rooftally.plans.tallies import CountExprs, count_rows
from rooftally.schema import COUNTY, KEY_FIELDS

IQR_MULTIPLIER = 1.5

INVALID_FLAG = "invalid_business_rule_flag"
ANY_OUTLIER_FLAG = "any_iqr_outlier_flag"
REMOVAL_FLAG = "remove_from_analysis_flag"

QUARTILES = {"q1": 0.25, "q3": 0.75}

# Maps each field to its (lower, upper) bounds; both are None if the field has no non-null values.
Bounds = Mapping[str, tuple[float | None, float | None]]


def with_fences(quartiles: DataFrame, k: float = IQR_MULTIPLIER) -> DataFrame:
    """Add ``iqr``, ``lower_bound`` and ``upper_bound`` columns computed from ``q1`` and ``q3``."""
    return quartiles.withColumns(_fence_columns(F.col("q1"), F.col("q3"), k))


def iqr_fences(
    sales: DataFrame,
    fields: Sequence[str] = KEY_FIELDS,
    k: float = IQR_MULTIPLIER,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute quartiles and IQR fences for each field, globally or per group. Fences are not clamped at zero."""
    return with_fences(
        describe(select_typed(sales, *group_by, *fields), fields, QUARTILES, group_by),
        k,
    )


def collect_bounds(fences: DataFrame) -> Bounds:
    """Collect global fences (one row per field) to the driver so later scans can apply them without a join."""
    return {row.field: (row.lower_bound, row.upper_bound) for row in fences.collect()}


def is_outlier(field: str, bounds: Bounds) -> Column:
    """Return a boolean column that is true where the field is strictly outside its bounds."""
    return null_to_false(~F.col(field).between(*bounds[field]))


def flag_iqr_outliers(sales: DataFrame, bounds: Bounds) -> DataFrame:
    """Add an outlier flag per field and a combined flag that is true if any field is an outlier."""
    flags = {f"{field}_iqr_outlier_flag": is_outlier(field, bounds) for field in bounds}
    return coerce(sales, list(bounds)).withColumns(
        {**flags, ANY_OUTLIER_FLAG: _has_any_outlier(bounds)}
    )


def flag_for_removal(sales: DataFrame, bounds: Bounds) -> DataFrame:
    """Flag invalid values and outliers, and mark rows with either for removal. No rows are dropped."""
    flagged = flag_iqr_outliers(flag_invalid_numeric(sales, INVALID_FLAG), bounds)
    return flagged.withColumn(
        REMOVAL_FLAG, F.col(INVALID_FLAG) | F.col(ANY_OUTLIER_FLAG)
    )


def filter_analysis_rows(flagged: DataFrame) -> DataFrame:
    """Return the rows not marked for removal, retaining the flag columns."""
    return flagged.filter(~F.col(REMOVAL_FLAG))


def remove_outliers(sales: DataFrame, k: float = IQR_MULTIPLIER) -> DataFrame:
    """Drop invalid rows and outliers, using IQR fences computed from the input."""
    return filter_analysis_rows(
        flag_for_removal(sales, collect_bounds(iqr_fences(sales, k=k)))
    )


def outlier_counts(bounds: Bounds) -> CountExprs:
    """Return aggregate expressions counting total rows and outliers per field in typed sales."""
    return {
        "rows_before": F.count("*"),
        **{
            f"{field}_outliers": F.count_if(is_outlier(field, bounds))
            for field in bounds
        },
    }


def removal_counts() -> CountExprs:
    """Return aggregate expressions counting flagged sales before and after removal, and by removal reason."""
    return {
        "rows_before": F.count("*"),
        "rows_after": F.count_if(~F.col(REMOVAL_FLAG)),
        "rows_removed": F.count_if(REMOVAL_FLAG),
        "invalid_rows": F.count_if(INVALID_FLAG),
        "outlier_rows": F.count_if(ANY_OUTLIER_FLAG),
    }


def with_outlier_counts(
    fences: DataFrame, counts: DataFrame, fields: Sequence[str] = KEY_FIELDS
) -> DataFrame:
    """Add each field's outlier count and percentage to global fences, given a row of :func:`outlier_counts`."""
    count_columns = {field: F.col(f"{field}_outliers") for field in fields}
    outlier_stats = explode_records(
        {
            "field": F.lit(field),
            "outlier_count": count,
            "outlier_percent": percent(count, "rows_before"),
        }
        for field, count in count_columns.items()
    )
    # Safe to broadcast: the fences have one row per field.
    return F.broadcast(fences).join(counts.select(outlier_stats), "field")


def fences_and_percentiles(values: Stored, k: float = IQR_MULTIPLIER) -> DataFrame:
    """Compute and checkpoint the quartiles, IQR fences and five percentiles of each typed column."""
    percentiles = {f"p{pct:02d}": pct / 100 for pct in (1, 5, 50, 95, 99)}
    fences = with_fences(
        describe(values, values.frame.columns, QUARTILES | percentiles), k
    )
    return checkpoint(
        fences.select(
            "field", *QUARTILES, "iqr", "lower_bound", "upper_bound", *percentiles
        )
    )


def iqr_report(
    sales: DataFrame, fields: Sequence[str] = KEY_FIELDS, k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Report the quartiles, IQR fences, five percentiles and outlier counts of each field."""
    values = materialise(select_typed(sales, *fields))
    fences = fences_and_percentiles(values, k)
    return with_outlier_counts(
        fences, count_rows(values.frame, outlier_counts(collect_bounds(fences))), fields
    )


def median_shift(
    fences: DataFrame, analysis: DataFrame | Stored, fields: Sequence[str] = KEY_FIELDS
) -> DataFrame:
    """Compare each field's median after filtering with its original median from :func:`fences_and_percentiles`."""
    medians_after = describe(
        analysis if isinstance(analysis, Stored) else analysis.select(*fields),
        fields,
        {"median": 0.5},
    )
    comparison_exprs = (
        "p50 AS median_before_filtering",
        "median AS median_after_filtering",
        "median - p50 AS median_change",
    )
    return (
        F.broadcast(fences)
        .join(medians_after, "field")
        .selectExpr("field", *comparison_exprs)
    )


def outlier_impact(flagged: DataFrame, fields: Sequence[str] = KEY_FIELDS) -> DataFrame:
    """Return each field's median before and after removal, along with the overall removal counts."""
    retained_columns = (
        F.when(~F.col(REMOVAL_FLAG), F.col(field)).alias(f"kept_{field}")
        for field in fields
    )
    counts = dict(removal_counts())
    medians = {
        f"median_{name}": median(name)
        for field in fields
        for name in (field, f"kept_{field}")
    }
    summary = summarise(
        flagged.select(
            REMOVAL_FLAG, INVALID_FLAG, ANY_OUTLIER_FLAG, *fields, *retained_columns
        ),
        [],
        counts | medians,
    )

    def compare_medians(field: str) -> dict[str, Column]:
        before = F.col(f"median_{field}")
        after = F.col(f"median_kept_{field}")
        return {
            "field": F.lit(field),
            "median_before_filtering": before,
            "median_after_filtering": after,
            "median_change": after - before,
        }

    return summary.select(explode_records(map(compare_medians, fields)), *counts)


def find_group_outliers(
    sales: DataFrame,
    group_by: str = COUNTY,
    fields: Sequence[str] = KEY_FIELDS,
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return one row per sale and field outside its group's fences, flagging those that are also global outliers."""
    values = materialise(select_typed(sales, "row_id", group_by, *fields))
    global_bounds = collect_bounds(with_fences(describe(values, fields, QUARTILES), k))
    quartiles = {
        f"{field}_{q}": Quantile(field, probability)
        for field in fields
        for q, probability in QUARTILES.items()
    }

    def build_outlier_columns(field: str) -> dict[str, Column]:
        return {
            "field": F.lit(field),
            group_by: F.col(group_by),
            "field_value": F.col(field),
            **_fence_columns(F.col(f"{field}_q1"), F.col(f"{field}_q3"), k),
            "global_outlier": is_outlier(field, global_bounds),
        }

    with_quartiles = lookup(
        values.frame, summarise(values, [group_by], quartiles), [group_by]
    )
    candidates = with_quartiles.select(
        "row_id", explode_records(map(build_outlier_columns, fields))
    )
    return candidates.filter(
        "field_value NOT BETWEEN lower_bound AND upper_bound"
    ).drop("iqr")


def trim_outliers_iteratively(
    sales: DataFrame, fields: Sequence[str] = KEY_FIELDS, k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Repeat outlier detection on the remaining rows until no outliers are found.

    Adds ``removed_in_round`` and ``kept``. The remaining rows are those within all earlier fences, so each
    iteration filters the same materialised values and nothing is rewritten between iterations.
    """
    values = materialise(select_typed(sales, *fields))
    round_exprs = [F.lit(None).cast("int")]
    while bounds := _violated_bounds(
        values.derive(values.frame.filter(F.isnull(F.coalesce(*round_exprs)))), k
    ):
        round_exprs.append(F.when(_has_any_outlier(bounds), len(round_exprs)))
    flagged = coerce(sales, fields).withColumn(
        "removed_in_round", F.coalesce(*round_exprs)
    )
    return flagged.withColumn("kept", F.isnull("removed_in_round"))


def _violated_bounds(values: Stored, k: float) -> Bounds:
    """Return the bounds of the fields that have at least one outlier."""
    stats = describe(
        values, values.frame.columns, {**QUARTILES, "lowest": F.min, "highest": F.max}
    )
    return collect_bounds(
        with_fences(stats, k).filter("lowest < lower_bound OR highest > upper_bound")
    )


def _has_any_outlier(bounds: Bounds) -> Column:
    return F.greatest(F.lit(False), *(is_outlier(field, bounds) for field in bounds))


def _fence_columns(q1: Column, q3: Column, k: float) -> dict[str, Column]:
    iqr = q3 - q1
    return {"iqr": iqr, "lower_bound": q1 - iqr * k, "upper_bound": q3 + iqr * k}
