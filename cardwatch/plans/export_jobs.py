"""Watchlist export: high-water mark of the landing folder and the entries still to export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import watchlist_export
from cardwatch.plans.inputs import Layers
from cardwatch.session import new_run_dir


def watchlist_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Largest numeric watchlist id already landed, with the files scanned and used."""
    return watchlist_export.high_water_mark(Layers(spark, root).watchlist_drops)


def export_new_watchlist_entries(spark: SparkSession, root: str, landing_dir: str | None = None) -> DataFrame:
    """Write sheet entries above the landed high-water mark as JSON files, one each, and return them.

    The files go to ``landing_dir``, by default a fresh folder under ``spark.checkpoint.dir``.
    """
    layers = Layers(spark, root)
    entries = watchlist_export.export_new_entries(layers.watchlist_sheet, layers.watchlist_drops)
    watchlist_export.write_export(entries, landing_dir or f"{new_run_dir(spark, 'watchlist_export')}/landing")
    return entries
