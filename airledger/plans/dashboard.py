"""Refresh the dashboard serving tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from airledger.operators import dashboard
from airledger.plans.lake import Lake
from airledger.plans.parallel import run_in_parallel
from airledger.sources.tables import replace_table


def refresh(lake: Lake, as_of: datetime, serving_path: str) -> dict[str, DataFrame]:
    """Compute every panel from one snapshot of silver and gold, and overwrite its table under `serving_path`."""
    silver = lake.silver_since(as_of - dashboard.PANEL_WINDOW)
    gold = lake.gold.read()
    recent_readings = dashboard.filter_recent_readings(silver, as_of)
    trend_readings = dashboard.filter_recent_readings(
        silver, as_of, dashboard.TREND_WINDOW
    )
    panels = {
        "key_figures": lambda: dashboard.key_figures(recent_readings),
        "map_points": lambda: dashboard.map_points(recent_readings),
        "device_ranking": lambda: dashboard.device_ranking(recent_readings),
        "trend": lambda: dashboard.aggregate_aqi_by_minute(trend_readings),
        "event_log": lambda: dashboard.event_log(recent_readings),
        "daily_summary": lambda: dashboard.daily_summary(gold),
    }

    def write_panel(name: str) -> DataFrame:
        return replace_table(panels[name](), f"{serving_path}/{name}")

    return run_in_parallel({name: partial(write_panel, name) for name in panels})
