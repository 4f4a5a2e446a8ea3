"""The open-data file catalog built from stored directory listings, and the refresh plan.

The catalog is a breadth-first walk over the link table of the latest fetch
of every listing page. Each step joins the frontier to the link table and
keeps links never reached before (a left anti-join), so repeated and cyclic
links end the walk. The link table is parsed once and written to the
session's checkpoint folder; every level's new URLs are checkpointed too, so
the plan stays a flat union and a lost executor never forces re-parsing pages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.operators.pages import latest_per_key, listing_entries
from balancete.session import reliable_checkpoint

# Root of the open-data site and the suffixes that mark a data file.
DEFAULT_ROOT = "https://data.example.org/dados/CIA_ABERTA/"
FILE_SUFFIXES = (".zip", ".txt", ".csv")
ARCHIVE_MARK = ".zip"
DEFAULT_RUN_AT = dt.datetime(2020, 3, 15, tzinfo=dt.timezone.utc)


def is_file(url: Column) -> Column:
    cond = F.lit(False)
    for suffix in FILE_SUFFIXES:
        cond = cond | url.endswith(suffix)
    return cond


def file_name(url: Column) -> Column:
    """Last path segment of a URL."""
    return F.substring_index(url, "/", -1)


def latest_entries(listing_pages: DataFrame) -> DataFrame:
    """Entries of the latest fetch of every listing page."""
    latest = latest_per_key(listing_pages.select("url", "fetched_at"), ["url"], "fetched_at", [])
    return listing_entries(listing_pages.join(latest, ["url", "fetched_at"], "left_semi"))


def catalog_descendants(listing_pages: DataFrame, root: str = DEFAULT_ROOT,
                        entries: DataFrame | None = None) -> DataFrame:
    """Every URL reachable from ``root`` with its smallest link distance.

    Each level adds only URLs never reached before, so the walk ends after at
    most as many levels as there are distinct URLs; in practice after the
    depth of the site. The reached set is the union of the written levels.
    """
    entries = entries if entries is not None else latest_entries(listing_pages)
    edges = reliable_checkpoint(entries.select(F.col("url").alias("parent"), F.col("link").alias("child"))
                                .filter(F.col("child").isNotNull()).distinct())
    spark = listing_pages.sparkSession
    frontier = spark.createDataFrame([(root, 0)], "url string, depth int")
    levels = [frontier]
    depth = 0
    while True:
        depth += 1
        reached = _union(levels).select("url")
        step = (frontier.filter(~is_file(F.col("url"))).select(F.col("url").alias("parent"))
                .join(edges, "parent", "inner")
                .select(F.col("child").alias("url")).distinct()
                .join(reached, "url", "left_anti")
                .select("url", F.lit(depth).alias("depth")))
        step = reliable_checkpoint(step)
        if step.isEmpty():
            return _union(levels)
        levels.append(step)
        frontier = step


def _union(levels: list[DataFrame]) -> DataFrame:
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def file_catalog(listing_pages: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every data file under ``root`` with the modified time its parent listing shows.

    The listing entries feed both the walk and the modified times, so the
    pages are parsed once and the entries written to the checkpoint folder.
    """
    entries = reliable_checkpoint(latest_entries(listing_pages))
    reached = catalog_descendants(listing_pages, root, entries)
    files = reached.filter(is_file(F.col("url"))).select("url")
    parents = reached.filter(~is_file(F.col("url"))).select("url")
    listed = (entries.join(parents, "url", "left_semi")
              .groupBy(F.col("link").alias("url"))
              .agg(F.max(F.struct("modified_at", "modified_text")).alias("m")))
    return files.join(listed, "url", "left").select(
        "url", file_name(F.col("url")).alias("file_name"),
        F.col("m.modified_text").alias("modified_text"), F.col("m.modified_at").alias("modified_at"),
        file_name(F.col("url")).contains(ARCHIVE_MARK).alias("is_archive"))


def last_ingested(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("url").agg(F.max("ingested_at").alias("last_ingested_at"))


def refresh_plan(catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files never ingested, ingested at or before their listed time, or without a listed time."""
    joined = catalog.join(last_ingested(ledger), "url", "left")
    stale = (F.col("last_ingested_at").isNull() | F.col("modified_at").isNull()
             | (F.col("last_ingested_at") <= F.col("modified_at")))
    return (joined.filter(stale)
            .select("url", "file_name", "modified_at", "last_ingested_at", "is_archive")
            .orderBy("url"))


def catalog_name_collisions(catalog: DataFrame) -> DataFrame:
    """File names shared by two or more catalog URLs."""
    return (catalog.groupBy("file_name")
            .agg(F.array_sort(F.collect_set("url")).alias("urls"))
            .filter(F.size("urls") >= 2)
            .select("file_name", F.size("urls").cast("bigint").alias("n_urls"), "urls"))


def ledger_orphans(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ledger URLs no longer in the catalog, with their last ingestion time."""
    return last_ingested(ledger).join(catalog.select("url"), "url", "left_anti")


def merge_ledger(ledger: DataFrame, plan: DataFrame, run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    """The ledger after a refresh run: planned URLs get ``run_at``, others keep their last time."""
    planned = plan.select("url").distinct().withColumn("ingested_at", F.lit(run_at).cast("timestamp"))
    kept = last_ingested(ledger).join(planned.select("url"), "url", "left_anti").select(
        "url", F.col("last_ingested_at").alias("ingested_at"))
    return kept.unionByName(planned)


def write_ledger(ledger: DataFrame, root: str, run_at: dt.datetime = DEFAULT_RUN_AT) -> str:
    """Write the merged ledger as a new whole snapshot under ``root`` and return its folder.

    Call it only after the planned files are loaded. Each run writes a new
    folder named by its run time, so an interrupted run never leaves a half
    ledger behind and nothing earlier is deleted; readers take the newest
    complete snapshot with ``read_ledger``.
    """
    folder = f"{root.rstrip('/')}/run_at={run_at.strftime('%Y%m%dT%H%M%S')}"
    ledger.write.parquet(folder)
    return folder


def read_ledger(spark, root: str) -> DataFrame:
    """The newest complete ledger snapshot written by ``write_ledger`` under ``root``."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [st.getPath().toString() for st in fs.listStatus(base)
            if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    if not done:
        raise FileNotFoundError(f"no complete ledger snapshot under {root}")
    return spark.read.parquet(max(done))


def ledger_history(ledger: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every entry that the ledger ever held over a series of refresh runs, with the runs between which it held.

    ``snapshots`` has the files listed at each run. A run loads a file that the ledger lacks (``added``), or whose entry is
    not newer than its listed time or has no listed time (``refetched``), and sets its entry to the run's time. Rows are
    ``url, ingested_at, change, previous_ingested_at, replaced_at``: an entry holds from ``ingested_at`` on and before
    ``replaced_at`` (null: still). Entries from before the runs have a null ``change``.

    A file's runs are folded in time order, each file by itself: there are at most as many steps as runs.
    """
    seen = snapshots.groupBy("url", "seen_at").agg(F.max("modified_at").alias("modified_at"))
    runs = seen.groupBy("url").agg(F.array_sort(F.collect_list(F.struct("seen_at", "modified_at"))).alias("runs"))
    entry = "struct<ingested_at: timestamp, change: string, previous_ingested_at: timestamp>"

    def step(entries: Column, run: Column) -> Column:
        last = F.try_element_at(entries, F.lit(-1))["ingested_at"]
        stale = last.isNull() | run["modified_at"].isNull() | (last <= run["modified_at"])
        loaded = F.struct(run["seen_at"].alias("ingested_at"),
                          F.when(last.isNull(), "added").otherwise("refetched").alias("change"),
                          last.alias("previous_ingested_at"))
        return F.when(stale, F.concat(entries, F.array(loaded.cast(entry)))).otherwise(entries)

    known = last_ingested(ledger).filter("last_ingested_at is not null")
    first = F.when(F.col("last_ingested_at").isNotNull(), F.array(F.struct(
        F.col("last_ingested_at").alias("ingested_at"), F.lit(None).cast("string").alias("change"),
        F.lit(None).cast("timestamp").alias("previous_ingested_at")).cast(entry))).otherwise(F.array().cast(f"array<{entry}>"))
    entries = F.aggregate(F.coalesce("runs", F.array().cast("array<struct<seen_at: timestamp, modified_at: timestamp>>")), first, step)
    both = known.join(runs, "url", "full").select("url", entries.alias("entries"))
    each = both.select("url", "entries", F.posexplode("entries").alias("position", "entry"))
    # the next entry that a run made ends this one; at equal times the later entry counts
    return each.select("url", "entry.*", F.get("entries", F.col("position") + 1)["ingested_at"].alias("replaced_at"))


def ledger_at(history: DataFrame, run_at: Column) -> DataFrame:
    """The whole ledger (``url, ingested_at``) that the run at ``run_at`` left."""
    return (history.filter((F.col("change").isNull() | (F.col("ingested_at") <= run_at))
                           & (F.col("replaced_at").isNull() | (F.col("replaced_at") > run_at)))
            .select("url", "ingested_at"))


def ledger_changes(history: DataFrame, runs: DataFrame) -> DataFrame:
    """What each run (``seen_at``) changed in the ledger, and how many files the ledger had then; one row without a file
    for a run that changed nothing."""
    changes = history.filter("change is not null").select(
        F.col("ingested_at").alias("seen_at"), "url", "change", "previous_ingested_at")
    added = changes.groupBy("seen_at").agg(F.count_if(F.col("change") == "added").alias("added"))
    before = history.filter("change is null").agg(F.count("*")).scalar()
    so_far = Window.orderBy("seen_at").rowsBetween(Window.unboundedPreceding, 0)  # one row for each run
    sizes = runs.select("seen_at").distinct().join(added, "seen_at", "left").select(
        "seen_at", (before + F.sum(F.coalesce("added", F.lit(0))).over(so_far)).alias("ledger_files"))
    return sizes.join(changes, "seen_at", "left").select("seen_at", "url", "change", "previous_ingested_at", "ledger_files")
