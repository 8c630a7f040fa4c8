"""Full and incremental refresh of the dashboard's datasets.

Each release stores its intermediate state alongside the panels: the summary, each hospital's latest
row and the rows with the lowest bed counts. The next incremental refresh uses this state instead of
the full history and reads only newly appended observations.
"""

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedpulse.functions.beds import (
    AVAILABLE,
    NEAR_SATURATION,
    NO_BAND,
    SATURATED,
    band,
    sum_free_beds,
)
from bedpulse.plans.dashboard.hospitals import (
    rank_min_bed_counts,
    get_min_bed_observations,
    get_latest_status,
    build_status_map,
)
from bedpulse.plans.dashboard.hours import profile_hours
from bedpulse.plans.dashboard.regions import rank_regions
from bedpulse.plans.dashboard.summary import SUMMARY_KEYS, merge_summaries, summarize
from bedpulse.plans.directory.districts import rank_districts
from bedpulse.scratch import scratch_folder
from bedpulse.sinks.commits import Commit, CommitFolder
from bedpulse.sinks.parquet import Report
from bedpulse.sinks.releases import current_release, write_datasets
from bedpulse.sinks.tables import Table
from bedpulse.sources.tables import load_all

log = logging.getLogger(__name__)


def compute_headline_metrics(
    summary: DataFrame, latest_status: DataFrame, districts: DataFrame
) -> DataFrame:
    """Compute one row of headline metrics from the summary, latest status and district counts."""
    status_totals = latest_status.agg(
        F.count("*").alias("hospitals"),
        *[
            F.count_if(band() == name).alias(name)
            for name in (AVAILABLE, NEAR_SATURATION, SATURATED)
        ],
        F.count_if(band() == NO_BAND).alias("unbanded"),
        sum_free_beds(),
    )
    return status_totals.select(
        summary.agg(F.max("created_at")).scalar().alias("as_of"),
        summary.agg(F.zeroifnull(F.sum("observations"))).scalar().alias("observations"),
        "*",
        districts.agg(F.zeroifnull(F.sum("er_operators")))
        .scalar()
        .alias("er_operators"),
    )


def refresh_dashboard(
    observations: DataFrame, directory: DataFrame, target: str
) -> Report:
    """Run a full refresh, publishing all datasets and the headline metrics as one release.

    A DataFrame's file listing is fixed when it is created, so all datasets reflect the same
    snapshot of the tables even while a stream appends to them.
    """
    with CommitFolder(directory.sparkSession, target).rewriting() as release_dir:
        return _write_release(release_dir, observations, directory)


def refresh_dashboard_incremental(
    observations: Table, directory: DataFrame, target: str
) -> Report:
    """Like `refresh_dashboard`, but read only the commits added since the current release.

    Falls back to a full refresh if a processed commit has been rewritten, e.g. by compaction.
    """
    releases = CommitFolder(directory.sparkSession, target)
    commits = observations.commits.current()
    last_release = releases.last()
    processed_commits = commits[: int(last_release.label.partition("-")[0] or 0)]
    if last_release.label == _coverage_label(processed_commits):
        pending_commits = commits[len(processed_commits) :]
        previous_dir = last_release.path
    else:
        pending_commits, previous_dir = commits, None
    log.info(
        "Reading %d of %d commits of observations", len(pending_commits), len(commits)
    )
    with releases.rewriting(_coverage_label(commits)) as release_dir:
        return _write_release(
            release_dir,
            observations.read_commits(pending_commits),
            directory,
            previous_dir,
        )


def _coverage_label(commits: Sequence[Commit]) -> str:
    """Build a release label that identifies `commits` by their count and a hash of their names."""
    names = " ".join(commit.name for commit in commits)
    return f"{len(commits)}-{hashlib.sha256(names.encode()).hexdigest()[:32]}"


def _write_release(
    release_dir: str,
    observations: DataFrame,
    directory: DataFrame,
    previous_dir: str | None = None,
) -> Report:
    """Write a release from `observations`, merged with the state in `previous_dir` if given."""
    spark = directory.sparkSession

    def materialize_state(datasets: dict[str, DataFrame]) -> list[DataFrame]:
        write_datasets(spark, f"{release_dir}/basis", datasets)
        return [
            spark.read.schema(df.schema).parquet(f"{release_dir}/basis/{name}")
            for name, df in datasets.items()
        ]

    def union_previous_state(name: str) -> DataFrame:
        if not previous_dir:
            return observations
        previous_state = spark.read.parquet(f"{previous_dir}/basis/{name}")
        return previous_state.unionByName(observations.select(previous_state.columns))

    summary = summarize(observations, *SUMMARY_KEYS)
    if previous_dir:
        summary = merge_summaries(
            spark.read.parquet(f"{previous_dir}/basis/summary"), summary
        )
    summary, districts = materialize_state(
        {"summary": summary, "districts": rank_districts(directory)}
    )
    latest_status, min_bed_observations = materialize_state(
        {
            "newest": get_latest_status(union_previous_state("newest"), summary),
            "lowest": get_min_bed_observations(union_previous_state("lowest"), summary),
        }
    )
    datasets = {
        "latest_status_map": build_status_map(latest_status, directory),
        "region_saturation": rank_regions(summary),
        "hour_profile": profile_hours(summary),
        "worst_hospitals": rank_min_bed_counts(min_bed_observations),
        "district_er_counts": districts,
        "headline": compute_headline_metrics(summary, latest_status, districts),
    }
    report = write_datasets(spark, release_dir, datasets)
    log.info("Wrote the dashboard to %s: %s", release_dir, report)
    return report


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard's datasets from one snapshot and return the headline metrics."""
    target = scratch_folder(spark, "dashboard")
    refresh_dashboard(*load_all(spark, data_dir, "er_realtime", "er_hospitals"), target)
    return spark.read.parquet(f"{current_release(spark, target)}/headline")
