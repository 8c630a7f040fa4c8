"""Publish multiple datasets atomically as a release that replaces the previous one."""

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from bedpulse.sinks.commits import CommitFolder
from bedpulse.sinks.parquet import Report, write_parquet

log = logging.getLogger(__name__)


def write_datasets(
    spark: SparkSession,
    folder: str,
    datasets: Mapping[str, DataFrame],
    in_turn: bool = False,
) -> Report:
    """Write independent datasets to subfolders concurrently and return their row counts.

    Set `in_turn` to write sequentially when they share an unpopulated cache; otherwise each write
    starts computing the cached data.
    """
    futures = {}
    with ThreadPoolExecutor(1 if in_turn else len(datasets)) as pool:
        for name, rows in datasets.items():
            write = inheritable_thread_target(spark)(write_parquet)
            futures[name] = pool.submit(write, rows, f"{folder}/{name}")
    return {name: future.result()["rows"] for name, future in futures.items()}


def publish_release(
    spark: SparkSession,
    location: str,
    datasets: Mapping[str, DataFrame],
    label: str = "",
    in_turn: bool = False,
) -> Report:
    """Publish `datasets` as the current release, unless this label was already published."""
    releases = CommitFolder(spark, location)
    if releases.holds(label):
        return {}
    with releases.rewriting(label) as folder:
        report = write_datasets(spark, folder, datasets, in_turn)
    log.info("Published %s: %s", folder, report)
    return report


def current_release(spark: SparkSession, location: str) -> str:
    """Return the path of the latest complete release, which has one subfolder per dataset."""
    current_commits = CommitFolder(spark, location).current()
    if not current_commits:
        raise FileNotFoundError(f"Nothing has been published at {location}")
    return current_commits[-1].path
