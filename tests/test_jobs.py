"""Test the jobs' side outputs and reports by running them through the CLI."""

import json
import logging
from collections import Counter
from datetime import timedelta
from operator import itemgetter

import pytest

from bedpulse.functions.numbers import decimals_as_doubles
from bedpulse.plans.dashboard.store import describe_columns, sync_table
from bedpulse.plans.directory.items import directory_feed_items
from bedpulse.plans.directory.upsert import directory_table
from bedpulse.plans.feeds.audit import verdict_table
from bedpulse.plans.feeds.beds import POLL_LOG_SCHEMA, stage_bed_items
from bedpulse.plans.feeds.notices import load_notices, refresh_table, snapshot_table
from bedpulse.plans.mart.rollup import METRIC_COLUMNS, MART_KEY, mart_table
from bedpulse.plans.mart.runs import run_log_table
from bedpulse.plans.observations.export import realtime_event_export
from bedpulse.plans.observations.retention import summary_table
from bedpulse.plans.observations.table import loaded_between, observation_table
from bedpulse.plans.topic.quarantine import (
    read_accepted_events,
    read_quarantined_records,
)
from bedpulse.schemas import RESPONSES, TABLES
from bedpulse.sinks.catalog import CatalogDatabase
from bedpulse.sinks.releases import current_release
from bedpulse.sources.database import trial_database
from bedpulse.sources.events import EVENT_FIELDS
from bedpulse.sources.tables import load, read_table, table_location
from bedpulse.sources.topic import FolderTopic
from bedpulse.streaming.board import board_table
from tests import brute_force
from tests.odd_rows import at_minute, make_xml_response, make_xml_item
from tests.support import (
    collect_as_dicts,
    assert_same_rows,
    crash_after_commits,
    read_rows,
    run_reference_query,
    write_rows,
    write_tables,
)
from tests.test_results import expected_rows

FACT_AND_DIRECTORY_INPUTS = {
    "observations": "@er_realtime",
    "directory": "@er_hospitals",
}


def read_mart(spark, location):
    return decimals_as_doubles(
        mart_table(spark, str(location)).read().select(*MART_KEY, *METRIC_COLUMNS)
    )


def read_current_release(spark, location, name):
    return spark.read.parquet(f"{current_release(spark, str(location))}/{name}")


def test_published_events_are_plain_json_and_counted_per_poll(
    spark, run, tmp_path, odd_dir
):
    paths = {name: str(tmp_path / name) for name in ("snapshots", "topic", "poll_log")}
    expected = list(brute_force.bed_feed_publish(odd_dir))
    events_per_poll = Counter(event["response_id"] for event in expected)

    run("load-notices", messages="@message_responses", target=paths["snapshots"])
    first, second = (
        run("publish-beds", polls="@bed_responses", **paths) for _ in range(2)
    )
    assert first == {"polls": len(events_per_poll), "events": len(expected)}
    assert second == {"polls": 0, "events": 0}

    records = FolderTopic(paths["topic"]).published(spark).collect()
    events = [
        {"response_id": record.source_id, **json.loads(record.payload)}
        for record in records
    ]
    assert_same_rows(events, expected)
    assert any("한 병원".encode() in record.payload for record in records)
    poll_log_df = read_table(spark, paths["poll_log"], POLL_LOG_SCHEMA)
    assert (
        dict(poll_log_df.select("response_id", "events").collect()) == events_per_poll
    )


def test_xml_files_are_ingested_as_responses(spark, run, tmp_path):
    source_dir = tmp_path / "files"
    target = str(tmp_path / "answers")
    source_dir.mkdir()
    (source_dir / "good.xml").write_bytes(
        make_xml_response(make_xml_item(hpid="A", dutyName="한 병원")).encode()
    )
    (source_dir / "cut.xml").write_text("<response><hea")
    assert run("land-answers", source=source_dir, collector_id=7, target=target) == {
        "rows": 2
    }
    (item,) = stage_bed_items(read_table(spark, target, RESPONSES)).collect()
    assert (item.collector_id, item.hpid, item.hpname) == (7, "A", "한 병원")


def test_notice_load_is_idempotent_and_reports_each_refresh(
    spark, run, tmp_path, odd_dir
):
    notices = list(brute_force.notice_feed_load(odd_dir))
    expected = Counter(
        (notice["collector_id"], notice["refreshed_at"]) for notice in notices
    )
    for _ in range(2):
        report = run("load-notices", messages="@message_responses", target=tmp_path)
        assert report == {"notices": len(notices), "refreshes": len(expected)}
    assert_same_rows(
        snapshot_table(spark, str(tmp_path)).read().select(*notices[0]), notices
    )
    refreshes = refresh_table(spark, str(tmp_path)).read().collect()
    assert {
        (r.collector_id, r.refreshed_at): r.snapshot_hospitals for r in refreshes
    } == expected


def test_split_and_replayed_notice_batches_match_single_load(spark, tmp_path, odd_dir):
    responses = load(spark, odd_dir, "message_responses")
    single_dir = tmp_path / "a"
    batched_dir = tmp_path / "b"
    load_notices(responses, str(single_dir))
    for bucket in (2, 0, 1, 2):
        load_notices(
            responses.where(f"pmod(response_id, 3) = {bucket}"), str(batched_dir)
        )
    for table in (snapshot_table, refresh_table):
        assert_same_rows(
            table(spark, str(batched_dir)).read(),
            collect_as_dicts(table(spark, str(single_dir)).read()),
        )


def test_new_run_does_not_republish_after_crash_before_poll_log_commit(
    spark, run, tmp_path
):
    paths = {name: str(tmp_path / name) for name in ("snapshots", "topic", "poll_log")}
    with crash_after_commits(1):
        run("publish-beds", polls="@bed_responses", label="first", **paths)
    event_count = FolderTopic(paths["topic"]).published(spark).count()
    assert (
        run("publish-beds", polls="@bed_responses", label="second", **paths)["events"]
        == 0
    )
    logged_count = (
        read_table(spark, paths["poll_log"], POLL_LOG_SCHEMA)
        .groupBy()
        .sum("events")
        .first()[0]
    )
    assert (
        FolderTopic(paths["topic"]).published(spark).count()
        == logged_count
        == event_count
        > 0
    )


def test_failed_responses_are_quarantined_with_their_bodies(
    spark, run, tmp_path, odd_dir
):
    report = run("gate-responses", feed="bed", source="@bed_responses", target=tmp_path)
    failed = [
        response
        for response in brute_force.answers(odd_dir, "bed")
        if not response["good"]
    ]
    assert report["quarantined"] == len(failed)
    columns = ("response_id", "outcome", "result_msg", "body")
    quarantine_df = (
        verdict_table(spark, str(tmp_path)).read().where("quarantined").select(*columns)
    )
    assert_same_rows(
        quarantine_df,
        [brute_force.select_columns(response, *columns) for response in failed],
    )


def test_directory_upsert_is_idempotent_and_quarantines_bad_records(
    spark, run, tmp_path, odd_dir
):
    target = tmp_path / "directory"
    run("import-table", name="er_hospitals", source="@er_hospitals", target=target)
    options = {
        "source": "@directory_responses",
        "target": target,
        "set_aside": tmp_path / "aside",
    }

    with pytest.raises(Exception, match="Directory response .* failed"):
        run("upsert-directory", "--strict", **options)
    assert_same_rows(
        directory_table(spark, str(target)).read(), read_rows(odd_dir, "er_hospitals")
    )

    report = run("upsert-directory", **options)
    assert run("upsert-directory", **options) == report
    expected = brute_force.directory_daily_upsert(odd_dir)
    assert_same_rows(
        decimals_as_doubles(directory_table(spark, str(target)).read()), expected
    )

    fetches = brute_force.answers(odd_dir, "directory")
    violations = brute_force.directory_limit_check(odd_dir)
    too_long = {
        (v["response_id"], v["item_no"])
        for v in violations
        if v["problem"] == "too_long"
    }
    assert report == {
        "fetched": sum(len(fetch["items"]) for fetch in fetches),
        "loaded": sum(
            at_minute(0) <= entry["updated_at"] < at_minute(9000) for entry in expected
        ),
        "entries": len(expected),
        "failed_fetches": sum(not fetch["good"] for fetch in fetches),
        "rejected_items": len(too_long),
    }
    columns = ("response_id", "result_msg", "body")
    failed = [
        brute_force.select_columns(fetch, *columns)
        for fetch in fetches
        if not fetch["good"]
    ]
    assert_same_rows(
        read_current_release(spark, tmp_path / "aside", "failed_fetches").select(
            *columns
        ),
        failed,
    )
    rejected = read_current_release(
        spark, tmp_path / "aside", "rejected_items"
    ).collect()
    assert {(item.response_id, item.item_no) for item in rejected} == too_long
    assert all(item.reason.startswith("too_long: ") for item in rejected)


def test_strict_staging_raises_on_failed_response(spark, odd_dir):
    with pytest.raises(Exception, match="Directory response .* failed"):
        directory_feed_items(spark, odd_dir, strict=True).collect()


def test_replay_resumes_after_a_crash_at_every_stage(spark, run, tmp_path, odd_dir):
    options = {
        "polls": "@bed_responses",
        "messages": "@message_responses",
        "target": tmp_path,
    }
    options |= {
        "directory_fetches": "@directory_responses",
        "directory": "@er_hospitals",
    }
    for _stage in (
        "set-aside",
        "directory",
        "notices",
        "topic",
        "polls",
        "observations",
        "mart",
    ):
        with crash_after_commits(1):
            run("replay-feeds", **options)
    assert run("replay-feeds", **options)["mart"] == {}

    expected = brute_force.feeds_to_hourly_status(odd_dir)
    assert_same_rows(read_mart(spark, tmp_path / "mart"), expected)
    stored = observation_table(spark, str(tmp_path / "observations")).read().collect()
    assert len({row.id for row in stored}) == len(stored)
    notices = [event["notice_msg"] for event in brute_force.bed_feed_publish(odd_dir)]
    assert sorted(row.notice_msg for row in stored) == sorted(notices)


def test_every_input_record_is_accepted_or_rejected(spark, run, tmp_path, odd_dir):
    report = run("validate-events", source="@bed_topic", target=tmp_path)
    offset_key = itemgetter("topic_partition", "topic_offset")
    payloads = {
        offset_key(record): record["payload"]
        for record in read_rows(odd_dir, "bed_topic")
    }
    reasons = Counter(
        row["reason"] for row in run_reference_query("bed_event_quarantine", odd_dir)
    )
    assert report == {"rows": len(payloads), **reasons}

    rejected = read_quarantined_records(spark, str(tmp_path)).collect()
    accepted = read_accepted_events(spark, str(tmp_path)).collect()
    assert all(row.payload == payloads[offset_key(row)] for row in rejected)
    assert all(row.hpid and row.event_time for row in accepted)
    assert sorted(map(offset_key, rejected + accepted)) == sorted(payloads)


@pytest.mark.parametrize(
    "mode, copies", [("replace", 1), ("insert-missing", 1), ("append", 2)]
)
def test_interval_rerun_per_write_mode(
    spark, run, tmp_path, odd_dir, caplog, mode, copies
):
    caplog.set_level(logging.INFO, "bedpulse")
    interval = {"start": "2026-03-07T16:59:59", "end": "2026-03-08T03:30+09:00"}
    for _ in range(2):
        run(
            "load-hours",
            **interval,
            **FACT_AND_DIRECTORY_INPUTS,
            target=tmp_path,
            mode=mode,
        )
    assert "covers 2026-03-08 01:00:00 to 2026-03-08 03:00:00" in caplog.text
    all_rows = run_reference_query("hourly_status_backfill", odd_dir)
    expected = [
        row for row in all_rows if at_minute(300) <= row["stat_hour"] < at_minute(420)
    ]
    assert_same_rows(read_mart(spark, tmp_path), expected * copies)


def test_replacing_an_hour_writes_only_that_hour(spark, run, tmp_path, odd_dir):
    run("backfill-mart", **FACT_AND_DIRECTORY_INPUTS, target=tmp_path)
    all_rows = run_reference_query("hourly_status_backfill", odd_dir)
    other_rows = [row for row in all_rows if row["stat_hour"] != at_minute(300)]
    options = {
        "start": "2026-03-07T16:00",
        "end": "2026-03-07T17:00",
        "target": tmp_path,
    }
    report = run("load-hours", **options, **FACT_AND_DIRECTORY_INPUTS)
    assert (
        report == {"rows": len(all_rows) - len(other_rows), "replaced": 1}
        and report["rows"]
    )
    (log_entry,) = run_log_table(spark, str(tmp_path)).read().collect()
    assert (log_entry.range_start, log_entry.range_end) == (
        at_minute(300),
        at_minute(360),
    )

    empty_hospitals = write_rows(tmp_path.parent / "nobody.parquet", "er_hospitals", [])
    options |= {
        "observations": "@er_realtime",
        "directory": empty_hospitals,
        "label": "emptying",
    }
    for allowed_commits in (1, 0):
        with crash_after_commits(allowed_commits):
            run("load-hours", **options)
    assert_same_rows(read_mart(spark, tmp_path), all_rows)
    run("load-hours", **options)
    visible_df = read_table(spark, str(tmp_path), TABLES["er_hourly_status"])
    assert_same_rows(decimals_as_doubles(visible_df.select(*other_rows[0])), other_rows)


def test_insert_missing_is_idempotent(run, tmp_path, odd_dir):
    run(
        "import-table",
        name="er_hourly_status",
        source="@er_hourly_status",
        target=tmp_path,
    )
    options = {"source": "@hourly_runs", "target": tmp_path, "mode": "insert-missing"}
    first, second = (
        run("load-runs", **options, **FACT_AND_DIRECTORY_INPUTS) for _ in range(2)
    )
    assert first["inserted"] == len(
        run_reference_query("hourly_status_insert_missing", odd_dir)
    )
    assert second == {"inserted": 0, "skipped": first["inserted"] + first["skipped"]}


def test_mart_backfill_is_idempotent(spark, run, tmp_path, odd_dir):
    for _ in range(2):
        run("backfill-mart", **FACT_AND_DIRECTORY_INPUTS, target=tmp_path)
    assert_same_rows(
        read_mart(spark, tmp_path),
        run_reference_query("hourly_status_backfill", odd_dir),
    )
    assert [
        len(paths) for paths in run("list-commits", location=tmp_path).values()
    ] == [1, 1]


def test_mart_repair_is_idempotent(run, tmp_path, odd_dir):
    first = run("repair-mart", source="@er_hourly_status", target=tmp_path)
    assert first["rows"] + first["removed"] == len(
        read_rows(odd_dir, "er_hourly_status")
    )
    second = run("repair-mart", source=tmp_path, target=tmp_path)
    assert second == {"rows": first["rows"], "removed": 0}


def test_compaction_reconciles_row_counts_and_partitions_by_date(
    spark, run, tmp_path, odd_dir
):
    paths = {"target": tmp_path / "kept", "set_aside": tmp_path / "aside"}
    rows = read_rows(odd_dir, "er_realtime")
    retained_ids = {
        row["id"] for row in run_reference_query("realtime_compaction", odd_dir)
    }
    missing_hpid_count = sum(not row["hpid"] for row in rows)
    for allowed_commits in (0, 1, 1):
        with crash_after_commits(allowed_commits):
            run("compact", source="@er_realtime", **paths)
    assert run("compact", source="@er_realtime", **paths) == {
        "read": len(rows),
        "set_aside": missing_hpid_count,
        "copies_dropped": len(rows) - missing_hpid_count - len(retained_ids),
        "kept": len(retained_ids),
    }
    assert (
        observation_table(spark, str(paths["set_aside"])).read().count()
        == missing_hpid_count
    )
    rerun_report = run("compact", source=paths["target"], **paths)
    assert rerun_report["read"] == rerun_report["kept"] == len(retained_ids)

    compacted_df = observation_table(spark, str(paths["target"])).read()
    assert_same_rows(
        compacted_df.select(*rows[0]),
        [row for row in rows if row["id"] in retained_ids],
    )
    assert (
        compacted_df.groupBy().sum("copies").first()[0]
        == len(rows) - missing_hpid_count
    )
    for pruned_file in tmp_path.glob("kept/*/created_date=2026-03-08/*.parquet"):
        pruned_file.write_text("unreadable")
    assert loaded_between(compacted_df, at_minute(0), at_minute(60)).count() > 0


def test_daily_compaction_leaves_earlier_days_unchanged(spark, run, tmp_path, odd_dir):
    target, reports = tmp_path / "observations", []
    for day in ("first", "second"):
        run(
            "ingest",
            "--once",
            topic="@bed_topic",
            target=target,
            checkpoint=tmp_path / day,
        )
        reports.append(run("compact", target=target, set_aside=tmp_path / "aside"))
    assert reports[0] == reports[1] and reports[0]["copies_dropped"] > 0
    assert reports[1]["read"] == len(read_rows(odd_dir, "bed_topic"))
    assert (
        observation_table(spark, str(target)).read().count() == 2 * reports[0]["kept"]
    )
    assert run("compact", target=target, set_aside=tmp_path / "aside") == {}


def test_incremental_archiving_is_exactly_once_across_crashes(spark, run, tmp_path):
    rows = [
        {"id": n, "hpid": ["A", "", None][n % 3], "hvec": n % 4 or None}
        | {"created_at": at_minute(n * 25)}
        for n in range(330)
    ]
    paths = {name: str(tmp_path / name) for name in ("target", "archive", "summary")}
    data_dir = write_tables(tmp_path / "tables", er_realtime=rows)
    source = table_location(data_dir, "er_realtime")
    run("import-table", name="er_realtime", source=source, target=paths["target"])
    run("archive-observations", **paths, days_to_keep=6)
    for days, allowed_commits in ((5, 1), (4, 2)):
        with crash_after_commits(allowed_commits):
            run("archive-observations", **paths, days_to_keep=days)

    cutoff_date = rows[-1]["created_at"].date() - timedelta(days=2)
    expired_count = sum(row["created_at"].date() < cutoff_date for row in rows)
    assert run("archive-observations", **paths)["kept"] == 330 - expired_count
    assert run("archive-observations", **paths)["archived"] == 0
    for output, expected in (
        ("archive", rows[:expired_count]),
        ("target", rows[expired_count:]),
    ):
        assert_same_rows(
            observation_table(spark, paths[output]).read().select(*rows[0]), expected
        )
    summary = summary_table(spark, paths["summary"]).read()
    assert_same_rows(summary, run_reference_query("realtime_retention", data_dir))


def test_region_backfill_is_idempotent_and_updates_only_region(
    spark, run, tmp_path, odd_dir
):
    run("import-table", name="er_realtime", source="@er_realtime", target=tmp_path)
    backfilled = {
        row["id"]: row
        for row in run_reference_query("realtime_region_backfill", odd_dir)
    }
    sources = Counter(row["region_source"] for row in backfilled.values())
    options = {"target": tmp_path, "directory": "@er_hospitals"}
    first, second = (run("backfill-regions", **options) for _ in range(2))
    assert Counter(first) == sources + Counter(rows=len(backfilled)) and second[
        "stored"
    ] == len(backfilled)
    rows = read_rows(odd_dir, "er_realtime")
    expected = [row | {"region": backfilled[row["id"]]["region"]} for row in rows]
    assert_same_rows(
        observation_table(spark, str(tmp_path)).read().select(*rows[0]), expected
    )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_event_export_is_lossless(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    stored = {row["id"]: row for row in read_rows(data_dir, "er_realtime")}
    for exported in collect_as_dicts(realtime_event_export(spark, data_dir)):
        row = stored.pop(exported["id"])
        event = {
            **row,
            "created_at": (row["created_at"] - timedelta(hours=9)).isoformat(),
        }
        fields = json.loads(exported["payload"], object_pairs_hook=list)
        assert fields == [(name, event[name]) for name in EVENT_FIELDS]
        assert (
            "\n" not in exported["payload"]
            and (row["hpname"] or "") in exported["payload"]
        )
        decoded = [
            exported[name] for name in ("hpid", "hvec", "notice_msg", "event_time")
        ]
        assert decoded == [
            row[name] for name in ("hpid", "hvec", "notice_msg", "created_at")
        ]
    assert not stored


def test_dashboard_refresh_publishes_all_panels(spark, run, tmp_path, odd_dir):
    report = run("refresh-dashboard", **FACT_AND_DIRECTORY_INPUTS, target=tmp_path)
    assert report.pop("headline") == 1 and len(report) == 5
    for name in report:
        assert_same_rows(
            read_current_release(spark, tmp_path, name),
            run_reference_query(name, odd_dir),
        )


def test_queries_read_job_output_tables(spark, run, tmp_path, odd_dir):
    target = table_location(str(tmp_path), "er_realtime")
    run(
        "ingest",
        "--once",
        topic="@bed_topic",
        target=target,
        checkpoint=tmp_path / "checkpoint",
    )
    run("query", name="band_counts", data_dir=tmp_path, target=tmp_path / "result")
    (total,) = (
        spark.read.parquet(str(tmp_path / "result"))
        .groupBy()
        .sum("observations")
        .first()
    )
    assert total == len(read_rows(odd_dir, "bed_topic"))


@pytest.mark.parametrize("name", ["er_realtime", "er_hospitals", "er_hourly_status"])
def test_table_round_trips_through_database(spark, run, tmp_path, odd_dir, name):
    url = trial_database(spark).url
    run("export-table", name=name, source=f"@{name}", url=url)
    run("import-table", name=name, source=url, target=tmp_path)
    imported_df = read_table(spark, str(tmp_path), TABLES[name]).drop("created_date")
    assert_same_rows(imported_df, read_rows(odd_dir, name))


def test_directory_is_upserted_into_database(spark, run, tmp_path, odd_dir):
    database = trial_database(spark)
    fetched = tmp_path / "fetched"
    run(
        "upsert-directory",
        source="@directory_responses",
        target=fetched,
        set_aside=tmp_path / "x",
    )
    for source in ("@er_hospitals", fetched, fetched):
        run(
            "sync-directory",
            source=source,
            url=database.url,
            set_aside=tmp_path / "unfit",
        )
    stored = decimals_as_doubles(database.read(spark, "er_hospitals"))
    assert_same_rows(stored, brute_force.directory_daily_upsert(odd_dir))


def test_mart_sync_deduplicates_by_hour_and_region(spark, run, tmp_path, odd_dir):
    database = trial_database(spark)
    expected = run_reference_query("hourly_status_dedupe", odd_dir)
    for _ in range(2):
        report = run(
            "sync-mart",
            source="@er_hourly_status",
            url=database.url,
            set_aside=tmp_path,
        )
        assert report == {"rows": len(expected), "rejected": 0}
    stored = decimals_as_doubles(database.read(spark, "er_hourly_status"))
    assert_same_rows(
        stored, [brute_force.select_columns(row, *stored.columns) for row in expected]
    )


@pytest.mark.parametrize("over_jdbc", [True, False])
def test_synced_tables_declare_and_enforce_column_constraints(
    spark, tmp_path, over_jdbc
):
    store = (
        trial_database(spark)
        if over_jdbc
        else CatalogDatabase("beds", str(tmp_path / "beds"))
    )

    def make_df(*rows: tuple):
        return spark.createDataFrame(
            list(rows), "hpid string, hpname string, hpbdn bigint"
        )

    initial_df = make_df(
        ("A", "한" * 100, 1), ("a", None, 2), ("B", "x" * 101, 3), ("C", "", 2**31)
    )
    assert sync_table(initial_df, "er_hospitals", store, str(tmp_path)) == {
        "rows": 2,
        "rejected": 2,
    }
    rejected = read_current_release(
        spark, tmp_path / "er_hospitals", "rejected"
    ).select("hpid", "reason")
    assert dict(rejected.collect()) == {
        "B": "too_long: hpname",
        "C": "out_of_range: hpbdn",
    }

    sync_table(
        make_df(("A", "", 4), ("D", "d", 5)), "er_hospitals", store, str(tmp_path)
    )
    with pytest.raises(Exception, match="truncation|EXCEED_LIMIT_LENGTH"):
        unvalidated_df = make_df(("A", "new", 6), ("E", "x" * 101, 7))
        store.upsert(unvalidated_df, "er_hospitals", ["hpid"], {"hpid": 20})
    stored = store.read(spark, "er_hospitals")
    assert sorted(stored.collect()) == [("A", "", 4), ("D", "d", 5), ("a", None, 2)]
    assert describe_columns(stored).collect()[1] == ("hpname", 100, None, 3, 1, 1)


def test_store_sync_is_idempotent(spark, run, tmp_path, odd_dir):
    options = {
        "database": "copies",
        "location": tmp_path / "db",
        "set_aside": tmp_path / "aside",
    }
    first, second = (run("sync-store", data_dir=odd_dir, **options) for _ in range(2))
    assert first == second
    assert_same_rows(
        spark.table("copies.er_hourly_status"), read_rows(odd_dir, "er_hourly_status")
    )


def test_streams_propagate_polls_from_landing_folder_to_board(
    spark, run, tmp_path, odd_dir
):
    paths = {name: tmp_path / name for name in ("snapshots", "topic", "poll_log")}
    run(
        "stream-beds",
        "--once",
        polls="@bed_responses",
        checkpoint=tmp_path / "first",
        **paths,
    )
    options = {
        "view": "board",
        "target": tmp_path / "board",
        "checkpoint": tmp_path / "second",
    }
    run("stream-view", "--once", topic=paths["topic"], **options)
    board_rows = board_table(spark, str(options["target"])).read().collect()
    published = {event["hpid"] for event in brute_force.bed_feed_publish(odd_dir)}
    assert sorted(row.hpid for row in board_rows) == sorted(published)


def test_predict_job_uses_saved_model(run, tmp_path, sample_dir):
    options = {
        "model": "beds",
        "observations": table_location(sample_dir, "er_realtime"),
    }
    report = run("train", **options, target=tmp_path / "model")
    assert report["absolute_error"] < report["absolute_error_of_no_change"]
    assert (
        run("predict", **options, saved=tmp_path / "model", target=tmp_path / "next")[
            "rows"
        ]
        > 0
    )


@pytest.mark.parametrize(
    "command, inputs, query",
    [
        (
            "nationwide-mart",
            {"observations": "@er_realtime"},
            "hourly_status_nationwide",
        ),
        (
            "directory-history",
            {"source": "@directory_responses", "directory": "@er_hospitals"},
            "directory_history",
        ),
    ],
)
def test_job_row_count_matches_query(run, tmp_path, odd_dir, command, inputs, query):
    assert run(command, **inputs, target=tmp_path) == {
        "rows": len(expected_rows(query, odd_dir))
    }
