"""Reference SQL (DuckDB) for the jobs, kept beside them as ``.sql`` files.

The scripts restate each job's result independently (different parsing
technique, plain SQL joins and windows) so tests can compare the Spark
output with them over the same raw tables registered as views.
"""

from __future__ import annotations

from importlib import resources

# View files in dependency order; each defines one or more temporary views.
VIEW_FILES = (
    "parsers_reference.sql",
    "clean_sales.sql",
    "clean_fulfillments.sql",
    "clean_movements.sql",
    "clean_snapshots.sql",
    "clean_purchase_orders.sql",
    "clean_receipts.sql",
    "clean_shipments.sql",
    "clean_telemetry.sql",
    "clean_masters.sql",
    "clean_versions.sql",
    "marts.sql",
    "reconcile.sql",
    "forecast.sql",
    "risk.sql",
    "reports.sql",
    "audits.sql",
)


def _read(package: str, name: str) -> str:
    return resources.files(package).joinpath(name).read_text(encoding="utf-8")


def definitions() -> str:
    """The parser macros and every reference view, as one DuckDB script."""
    parts = [_read("shelfwise.functions", "parsers.sql")]
    parts += [_read("shelfwise.plans", f) for f in VIEW_FILES]
    return "\n".join(parts)


def reference_script(view: str) -> str:
    """A DuckDB script that defines all reference views and selects ``view``."""
    return definitions() + f"\nSELECT * FROM {view};\n"
