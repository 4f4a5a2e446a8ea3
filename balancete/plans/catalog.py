"""Runnable jobs that keep the landed files current: catalog, refresh plan and ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import catalog, pages
from balancete.session import scratch_path
from balancete.sources import tables


def listing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.listing_entries(tables.listing_pages(spark, data_dir))


def catalog_descendants(spark: SparkSession, data_dir: str, root: str = catalog.DEFAULT_ROOT) -> DataFrame:
    return catalog.catalog_descendants(tables.listing_pages(spark, data_dir), root)


def file_catalog(spark: SparkSession, data_dir: str, root: str = catalog.DEFAULT_ROOT) -> DataFrame:
    return catalog.file_catalog(tables.listing_pages(spark, data_dir), root)


def refresh_plan(spark: SparkSession, data_dir: str, root: str = catalog.DEFAULT_ROOT) -> DataFrame:
    return catalog.refresh_plan(file_catalog(spark, data_dir, root), tables.ingest_ledger(spark, data_dir))


def catalog_name_collisions(spark: SparkSession, data_dir: str, root: str = catalog.DEFAULT_ROOT) -> DataFrame:
    return catalog.catalog_name_collisions(file_catalog(spark, data_dir, root))


def ledger_orphans(spark: SparkSession, data_dir: str, root: str = catalog.DEFAULT_ROOT) -> DataFrame:
    return catalog.ledger_orphans(tables.ingest_ledger(spark, data_dir), file_catalog(spark, data_dir, root))


def ingest_ledger_merge(spark: SparkSession, data_dir: str, run_at: dt.datetime = catalog.DEFAULT_RUN_AT,
                        root: str = catalog.DEFAULT_ROOT) -> DataFrame:
    return catalog.merge_ledger(tables.ingest_ledger(spark, data_dir), refresh_plan(spark, data_dir, root), run_at)


def record_refresh(spark: SparkSession, data_dir: str, ledger_root: str,
                   run_at: dt.datetime = catalog.DEFAULT_RUN_AT, root: str = catalog.DEFAULT_ROOT) -> str:
    """Write the merged ledger of a refresh run as a new snapshot under ``ledger_root``; return its folder.

    Call it once the planned files have been fetched and loaded (for example
    after the incremental ingest has processed them), so the ledger never
    claims a file whose rows are not in the statement table.
    """
    merged = ingest_ledger_merge(spark, data_dir, run_at, root)
    return catalog.write_ledger(merged, ledger_root, run_at)


def ingest_ledger_history(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """What each refresh run added to the ledger or fetched again, over all stored runs.

    The history is written to ``history_path`` (a new folder; by default one under the checkpoint folder). From there
    :func:`balancete.operators.catalog.ledger_at` gives back the whole ledger of any run.
    """
    snapshots = tables.catalog_snapshots(spark, data_dir)
    path = history_path or scratch_path(spark, "ledger-history")
    catalog.ledger_history(tables.ingest_ledger(spark, data_dir), snapshots).write.parquet(path)
    return catalog.ledger_changes(spark.read.parquet(path), snapshots)
