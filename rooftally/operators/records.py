"""Record filtering and type coercion."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rooftally.functions.dates import year_month
from rooftally.functions.parsing import finite_or_null, parse_date, parse_number
from rooftally.functions.text import matches_stripped
from rooftally.plans.shapes import with_columns_once
from rooftally.schema import DATE_COLUMNS, DERIVED_NUMBER_COLUMNS, NUMBER_COLUMNS

RESIDENTIAL = "Residential"
TYPED_COLUMNS = (*DATE_COLUMNS, *NUMBER_COLUMNS, *DERIVED_NUMBER_COLUMNS)

# Column metadata that lets downstream operators skip columns that are already coerced.
_COERCED_METADATA = {"coerced": True}


def has_property_type(property_type: str = RESIDENTIAL) -> Column:
    """Return a predicate matching ``property_type`` exactly, ignoring surrounding whitespace."""
    raw_type = F.col("property_type")
    # The substring filter is pushed down to the Parquet scan, and exact matches skip the regex.
    return raw_type.contains(property_type) & (
        (raw_type == property_type)
        | matches_stripped(raw_type, re.escape(property_type))
    )


def filter_property_type(
    records: DataFrame, property_type: str = RESIDENTIAL
) -> DataFrame:
    """Filter records to one property type, leaving the column's values unchanged."""
    return records.filter(has_property_type(property_type))


def coerce(
    records: DataFrame,
    columns: Sequence[str] = TYPED_COLUMNS,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Cast the known numeric and date columns in ``columns`` to their types; invalid values become null.

    Missing columns are skipped. Every listed column is parsed even if it is unused downstream, so pass
    only the ones you need.
    """
    pending_columns = {
        field.name: isinstance(field.dataType, StringType)
        for field in records.schema
        if field.name in columns
        and field.name in TYPED_COLUMNS
        and field.metadata != _COERCED_METADATA
    }
    if not pending_columns:
        return records
    cast_exprs = {
        name: _cast_column(name)
        for name, is_string in pending_columns.items()
        if not is_string
    }

    # Use one array transform per type group. An expression per column would push the generated method past
    # the JVM's JIT compilation size limit and run several times slower.
    parsed_arrays = {}
    for type_group, parse in (
        ("_dates", lambda value: parse_date(value, date_formats)),
        ("_numbers", parse_number),
    ):
        names = [
            name
            for name, is_string in pending_columns.items()
            if is_string and _type_group(name) == type_group
        ]
        if names:
            parsed_arrays[type_group] = F.transform(F.array(*names), parse)
            cast_exprs.update(
                {
                    name: F.expr(f"{type_group}[{index}]")
                    for index, name in enumerate(names)
                }
            )
    coerced_columns = {
        name: expr.alias(name, metadata=_COERCED_METADATA)
        for name, expr in cast_exprs.items()
    }
    return with_columns_once(records, parsed_arrays).select(
        *(coerced_columns.get(name, f"`{name}`") for name in records.columns)
    )


def select_typed(records: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns and coerce the known numeric and date ones."""
    return coerce(records.select(*dict.fromkeys(columns)))


def coerce_with_failure_count(
    records: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Coerce all known columns and add ``values_lost``, the per-row count of non-null values that became null."""
    present_columns = [name for name in TYPED_COLUMNS if name in records.columns]
    non_null_count = F.expr(
        " + ".join(["0", *(f"int({name} IS NOT NULL)" for name in present_columns)])
    )
    parsed = coerce(
        records.withColumn("values_lost", non_null_count), present_columns, date_formats
    )
    return parsed.withColumn("values_lost", F.col("values_lost") - non_null_count)


def add_month(
    records: DataFrame, date_column: str, output_column: str = "year_month"
) -> DataFrame:
    """Add a ``YYYY-MM`` column derived from ``date_column``; null dates produce null."""
    return coerce(records, [date_column]).withColumn(
        output_column, year_month(date_column)
    )


def first_records(
    records: DataFrame, count: int, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return the first ``count`` records sorted by ``order_by``, defaulting to source order."""
    source_order = [
        name
        for name in ("file_month", "row_id", "listing_key")
        if name in records.columns
    ]
    return records.orderBy(*(order_by or source_order or records.columns)).limit(count)


def _type_group(name: str) -> str:
    return "_dates" if name in DATE_COLUMNS else "_numbers"


def _cast_column(name: str) -> Column:
    """Cast a non-string column to the library's standard date or numeric type."""
    return (
        F.col(name).cast("timestamp_ntz")
        if name in DATE_COLUMNS
        else finite_or_null(F.col(name).cast("double"))
    )
