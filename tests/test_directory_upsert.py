"""The directory job stages each item once for all its outputs. Responses are synthetic."""

import pytest
from pyspark.sql import functions as F

from bedpulse.plans.directory import items
from bedpulse.plans.directory.upsert import directory_table, upsert_directory
from bedpulse.sinks.releases import current_release
from bedpulse.sources.responses import item_text
from bedpulse.sources.tables import load_all
from tests.odd_rows import at_minute, make_xml_response, make_xml_item
from tests.support import collect_as_dicts, assert_same_rows, write_tables


def make_response(
    response_id: int, body: str | None, http_status: int | None = 200
) -> dict:
    metadata = {
        "response_id": response_id,
        "collector_id": 1,
        "fetched_at": at_minute(response_id),
    }
    return metadata | {"http_status": http_status, "body": body}


@pytest.fixture
def upsert(spark, tmp_path):
    """Upsert responses into an empty directory table; return the report and each output's rows."""

    def run_job(*responses: dict) -> tuple[dict, list[dict], list[dict], list[dict]]:
        data_dir = write_tables(
            tmp_path / "tables", directory_responses=list(responses)
        )
        tables = load_all(spark, data_dir, "directory_responses", "er_hospitals")
        target = str(tmp_path / "directory")
        quarantine_path = str(tmp_path / "aside")
        report = upsert_directory(*tables, target, quarantine_path)
        failed, rejected = (
            collect_as_dicts(
                spark.read.parquet(f"{current_release(spark, quarantine_path)}/{name}")
            )
            for name in ("failed_fetches", "rejected_items")
        )
        return (
            report,
            collect_as_dicts(directory_table(spark, target).read()),
            failed,
            rejected,
        )

    return run_job


def test_each_item_is_staged_once(spark, monkeypatch, upsert):
    staged_count = spark.sparkContext.accumulator(0)

    @F.udf
    def count_calls(text):
        staged_count.add(1)
        return text

    monkeypatch.setattr(
        items,
        "item_text",
        lambda tag: count_calls(item_text(tag)) if tag == "hpid" else item_text(tag),
    )
    report, *_ = upsert(
        make_response(
            1, make_xml_response(*[make_xml_item(hpid="A" * n) for n in (1, 2, 30)])
        )
    )
    assert (report["loaded"], report["rejected_items"]) == (2, 1)
    assert staged_count.value == 3


def test_failed_empty_and_duplicate_responses_add_no_entries(upsert):
    body = make_xml_response(
        make_xml_item(hpid="A"),
        make_xml_item(dutyName="no id"),
        make_xml_item(hpid="B" * 21),
    )
    failures = {
        "no_response": make_response(3, None, None),
        "malformed": make_response(4, None),
        "http_error": make_response(5, body, 500),
    }
    responses = [
        make_response(1, body),
        make_response(2, make_xml_response()),
        *failures.values(),
    ]
    report, entries, failed, rejected = upsert(*responses, *responses)

    counts = {
        "fetched": 3,
        "loaded": 2,
        "entries": 2,
        "failed_fetches": 3,
        "rejected_items": 1,
    }
    assert report == counts
    assert sorted((row["hpid"], row["hpname"]) for row in entries) == [
        ("", "no id"),
        ("A", ""),
    ]
    null_result = {"result_code": None, "result_msg": None}
    assert_same_rows(
        failed,
        [row | null_result | {"outcome": outcome} for outcome, row in failures.items()],
    )
    (item,) = rejected
    assert [*item] == [
        "response_id",
        "item_no",
        "fetched_at",
        *items.DIRECTORY_COLUMNS,
        "reason",
    ]
    assert (item["response_id"], item["item_no"], item["reason"]) == (
        1,
        3,
        "too_long: hpid",
    )


def test_empty_input_produces_empty_outputs(upsert):
    report, *outputs = upsert()
    assert set(report.values()) == {0} and outputs == [[], [], []]
