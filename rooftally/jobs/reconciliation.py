"""Row count reconciliation checks that validate a run."""

from collections.abc import Mapping

from rooftally.errors import ReconciliationError
from rooftally.plans.shapes import literal_rows
from rooftally.sources.datasets import Output


def reconcile_counts(output: Output, checks: Mapping[str, tuple[int, int]]) -> None:
    """Write a report of each check's expected and actual count, then raise on any mismatch."""
    report_rows = [
        {"check": name, "expected": expected, "found": actual}
        for name, (expected, actual) in checks.items()
    ]
    output.write_report("reconciliation", literal_rows(output.spark, report_rows))
    failures = [
        f"{name}: expected {expected}, found {actual}"
        for name, (expected, actual) in checks.items()
        if expected != actual
    ]
    if failures:
        raise ReconciliationError("; ".join(failures))
