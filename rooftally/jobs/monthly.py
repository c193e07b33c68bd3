"""End-to-end monthly pipeline that can resume after an interruption.

::

    extracts -> enrich -> features -> outliers
                      \\-> clean

Cleaning runs as a separate branch because it drops the office columns that the segment summaries need.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from rooftally.jobs.clean import CLEANED_DATASET, clean_dataset
from rooftally.jobs.enrich import get_dataset_name, enrich_load, get_first_month
from rooftally.jobs.features import FEATURES_DATASET, build_features
from rooftally.jobs.outliers import ANALYSIS_DATASET, FLAGGED_DATASET, screen_dataset
from rooftally.jobs.reconciliation import reconcile_counts
from rooftally.plans.concurrency import run_concurrently
from rooftally.schema import SOLD
from rooftally.sources import filesystem
from rooftally.sources.datasets import Output, read_dataset
from rooftally.sources.extracts import ExtractSource
from rooftally.sources.monthly import FIRST_MONTH, plan_load

log = logging.getLogger(__name__)

STAGE_MANIFEST = "_stage.json"


@dataclass(frozen=True)
class StageResult:
    """Result of a completed stage: output location, attempt ID, and row counts and observed metrics per dataset."""

    output: Output
    attempt: str
    rows: Mapping[str, int]
    tallies: Mapping[str, Mapping[str, int]]


def run_month(
    source: ExtractSource,
    rates_path: str,
    boundaries_path: str,
    output: Output,
    as_of: date,
    start_month: str = FIRST_MONTH,
) -> DataFrame:
    """Run every stage that has not yet completed for these inputs, and return the analysis dataset."""
    spark = output.spark
    load_plan = plan_load(source, as_of, start_month, cap_rule="both")
    enriched_name = get_dataset_name(load_plan, SOLD)
    first_month = get_first_month(load_plan, SOLD)

    def enrich_feeds(stage_output: Output) -> dict[str, DataFrame]:
        return {
            get_dataset_name(load_plan, feed): df
            for feed, df in enrich_load(load_plan, rates_path, stage_output).items()
        }

    inputs = [
        source.settings(),
        load_plan.span,
        load_plan.files,
        filesystem.fingerprint(spark, rates_path),
    ]
    enrich_result = run_stage(output.within("enrich"), inputs, enrich_feeds)
    sold_path = enrich_result.output.path(enriched_name)

    def run_analysis_branch() -> tuple[StageResult, StageResult]:
        features_result = run_stage(
            output.within("features"),
            [enrich_result.attempt, filesystem.fingerprint(spark, boundaries_path)],
            lambda stage_output: {
                FEATURES_DATASET: build_features(
                    sold_path, boundaries_path, stage_output, first_month=first_month
                )
            },
        )
        return features_result, run_stage(
            output.within("outliers"),
            [features_result.attempt],
            lambda stage_output: screen_dataset(
                features_result.output.path(FEATURES_DATASET), stage_output
            ),
        )

    def run_cleaning_branch() -> StageResult:
        return run_stage(
            output.within("clean"),
            [enrich_result.attempt],
            lambda stage_output: {
                CLEANED_DATASET: clean_dataset(sold_path, stage_output)
            },
        )

    (features_result, outliers_result), clean_result = run_concurrently(
        spark, run_analysis_branch, run_cleaning_branch
    )

    row_counts = {
        **enrich_result.rows,
        **clean_result.rows,
        **features_result.rows,
        **outliers_result.rows,
    }
    invalid_count, removed_count = (
        outliers_result.tallies[FLAGGED_DATASET][metric]
        for metric in ("invalid_rows", "rows_removed")
    )
    reconcile_counts(
        output,
        {
            "features keep every enriched sale": (
                row_counts[enriched_name],
                row_counts[FEATURES_DATASET],
            ),
            "flagging keeps every sale": (
                row_counts[FEATURES_DATASET],
                row_counts[FLAGGED_DATASET],
            ),
            "analysis lacks only flagged sales": (
                row_counts[FLAGGED_DATASET] - removed_count,
                row_counts[ANALYSIS_DATASET],
            ),
            "cleaning removes only invalid sales": (
                row_counts[enriched_name] - invalid_count,
                row_counts[CLEANED_DATASET],
            ),
        },
    )
    return read_dataset(spark, outliers_result.output.path(ANALYSIS_DATASET))


def run_stage(
    output: Output,
    inputs: Sequence[object],
    stage_fn: Callable[[Output], Mapping[str, DataFrame]],
) -> StageResult:
    """Run a stage unless its manifest shows that it completed with the same ``inputs`` and its datasets still exist.

    The manifest is cleared before the stage runs and written afterwards, so partial output is never treated as
    complete. Downstream stages include this stage's ``attempt`` ID in their inputs, so they rerun whenever it does.
    """
    spark = output.spark
    manifest_path = output.path(STAGE_MANIFEST)
    input_hash = hashlib.sha256(
        json.dumps([output.file_format, *inputs]).encode()
    ).hexdigest()
    try:
        manifest = json.loads(filesystem.read_text(spark, manifest_path) or "{}")
    except json.JSONDecodeError:
        manifest = {}
    outputs_exist = all(
        filesystem.exists(spark, output.path(f"{name}/_SUCCESS"))
        for name in manifest.get("rows", ())
    )
    if manifest.get("inputs") == input_hash and "tallies" in manifest and outputs_exist:
        log.info("%s is up to date", output.folder)
    else:
        filesystem.write_text(spark, manifest_path, "{}")
        row_counts = {
            name: output.row_count(name, df) for name, df in stage_fn(output).items()
        }
        observed_metrics = {
            name: counts.figures() for name, counts in output.tallies.items()
        }
        manifest = {
            "inputs": input_hash,
            "attempt": uuid.uuid4().hex,
            "rows": row_counts,
            "tallies": observed_metrics,
        }
        filesystem.write_text(spark, manifest_path, json.dumps(manifest, indent=2))
    return StageResult(
        output, manifest["attempt"], manifest["rows"], manifest["tallies"]
    )
