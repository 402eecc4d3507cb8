"""Reference SQL (DuckDB dialect) stored beside the jobs, used to test them independently.

Each ``<name>.sql`` file in this folder states what one job returns, over views named after the
tables (deliveries, forecast_requests, sales_text, legacy_outputs, scored_holdout).
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()
