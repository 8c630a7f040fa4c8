"""Test that incremental dashboard refreshes match a full rebuild."""

import logging
import random

import pytest

from bedpulse.plans.observations.table import with_created_date, observation_table
from bedpulse.sinks.releases import current_release
from bedpulse.sources.tables import load, table_location
from tests.support import (
    assert_same_rows,
    crash_after_commits,
    read_rows,
    run_reference_query,
    write_tables,
)

PANELS = ("latest_status_map", "region_saturation", "hour_profile", "worst_hospitals")


class Dashboard:
    """Test harness for an observation table and its dashboard, using the hospitals in `data_dir`."""

    def __init__(self, spark, run, caplog, folder, data_dir):
        self.spark = spark
        self.run = run
        self.caplog = caplog
        self.folder, self.data_dir = folder, data_dir
        self.table = observation_table(spark, str(folder / "observations"))

    def observations(self, rows: list[dict], name: str):
        data_dir = write_tables(self.folder / name, er_realtime=rows)
        return with_created_date(load(self.spark, data_dir, "er_realtime"))

    def refresh(self) -> int:
        """Refresh the dashboard and return the number of commits read."""
        with self.caplog.at_level(logging.INFO, "bedpulse"):
            self.run(
                "refresh-dashboard",
                observations=self.table.commits.location,
                directory=table_location(self.data_dir, "er_hospitals"),
                target=self.folder / "dashboard",
            )
        return [
            record.args[0]
            for record in self.caplog.records
            if record.msg.startswith("Reading")
        ][-1]

    def assert_shows(self, data_dir: str) -> None:
        release = current_release(self.spark, str(self.folder / "dashboard"))
        for dataset, query in [*zip(PANELS, PANELS), ("headline", "dashboard_refresh")]:
            actual_df = self.spark.read.parquet(f"{release}/{dataset}")
            assert_same_rows(actual_df, run_reference_query(query, data_dir))


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_refresh_reads_only_new_commits_regardless_of_event_time(
    spark, run, caplog, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    dashboard = Dashboard(spark, run, caplog, tmp_path, data_dir)
    rows = read_rows(data_dir, "er_realtime")
    random.Random(1).shuffle(rows)
    for part in range(3):
        dashboard.table.append(dashboard.observations(rows[part::3], f"part-{part}"))
        assert dashboard.refresh() == 1
    dashboard.assert_shows(data_dir)


def test_crashes_reruns_and_compaction_do_not_double_count_rows(
    spark, run, caplog, tmp_path, odd_dir
):
    dashboard = Dashboard(spark, run, caplog, tmp_path, odd_dir)
    rows = read_rows(odd_dir, "er_realtime")
    first_df, second_df = (
        dashboard.observations(rows[part::2], f"part-{part}") for part in range(2)
    )

    # Compaction of the first commit finishes only after the dashboard has read the second commit.
    dashboard.table.append(first_df.union(first_df))
    compaction_table = observation_table(spark, dashboard.table.commits.location)
    dashboard.table.append(second_df)
    assert dashboard.refresh() == 2
    compaction_table.replace(first_df)

    with crash_after_commits(0):
        dashboard.refresh()
    assert [dashboard.refresh(), dashboard.refresh()] == [2, 0]
    dashboard.assert_shows(odd_dir)
