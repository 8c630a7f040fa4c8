"""Test queries on small synthetic datasets with hand-computed expected results."""

import pytest

from bedpulse.catalog import QUERIES
from tests.odd_rows import at_minute, make_xml_response, make_xml_item
from tests.support import write_tables


def make_observation(hpid: str | None, minute: float, **values: object) -> dict:
    return {"hpid": hpid, "created_at": at_minute(minute), **values}


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a query runner that returns `columns` as sorted tuples. Observations get sequential IDs."""

    def run_query(
        name: str, columns: str, observations=(), **tables: list[dict]
    ) -> list[tuple]:
        rows_with_ids = [
            {"id": row_id, **row} for row_id, row in enumerate(observations)
        ]
        result_df = QUERIES[name](
            spark, write_tables(tmp_path, er_realtime=rows_with_ids, **tables)
        )
        return sorted(map(tuple, result_df.select(*columns.split()).collect()))

    return run_query


def test_two_hospital_region_is_overloaded_while_one_is_saturated(answer):
    rows = [
        make_observation("A", 5 * n, hvec=beds, region="세종")
        for n, beds in enumerate([2, 0, -1, 3])
    ]
    rows += [make_observation("B", 5 * n, hvec=4, region="세종") for n in range(4)]
    columns = "started_at ended_at peak_pct fewest_beds fewest_hospitals"
    assert answer("region_overloads", columns, rows) == [
        (at_minute(5), at_minute(15), 50.0, 4, 2)
    ]


def test_identity_changes_include_renames_but_not_first_non_null_phone(answer):
    rows = [make_observation(hpid, 0, hpname="Old") for hpid in "AB"]
    rows += [make_observation("A", 5, hpname="Old", duty_tel="02-1", region="서울")]
    rows += [
        make_observation("B", minute, hpname="New", duty_tel="02-2", region="서울")
        for minute in (5, 10)
    ]
    columns = "hpid field value observations is_current"
    assert answer("hospital_identity_changes", columns, rows) == [
        ("B", "hpname", "New", 2, True),
        ("B", "hpname", "Old", 1, False),
    ]


def test_equipment_outage_ends_only_on_y_flag(answer):
    flags = {
        "A": ["N", "", "N", "Y"],
        "B": ["Y", None, "N", ""],
        "C": ["Y", "", "y", "Y"],
    }
    rows = [
        make_observation(hpid, 5 * n, hvctayn=flag)
        for hpid in flags
        for n, flag in enumerate(flags[hpid])
    ]
    columns = "hpid equipment started_at down_seconds was_usable"
    assert answer("equipment_outages", columns, rows) == [
        ("A", "ct", at_minute(0), 900.0, False),
        ("B", "ct", at_minute(10), None, True),
    ]


def test_batch_audit_flags_immediate_and_delayed_retries_but_not_resent_rows(answer):
    batches = [(0, "ABAB"), (5, "ABB"), (10, "AB"), (40, "A"), (10, "A")]
    rows = [
        make_observation(hpid, minute) for minute, hpids in batches for hpid in hpids
    ]
    columns = "created_at row_count repeated_rows retried stalled"
    assert answer("load_batch_audit", columns, rows) == [
        (at_minute(0), 4, 2, True, False),
        (at_minute(5), 3, 1, False, False),
        (at_minute(10), 3, 1, True, True),
        (at_minute(40), 1, 0, False, False),
    ]


def test_delistings_include_dropped_and_never_listed_hospitals(answer):
    daily_listings = [("ABC", 3), ("AB", 2), ("A", 2)]
    responses = [
        {"response_id": day, "collector_id": 1, "fetched_at": at_minute(1440 * day)}
        | {
            "http_status": 200,
            "body": make_xml_response(
                *[make_xml_item(hpid=hpid) for hpid in hpids], total=total
            ),
        }
        for day, (hpids, total) in enumerate(daily_listings)
    ]
    directory = [{"hpid": hpid, "duty_eryn": "1"} for hpid in "ABD"]
    tables = {"directory_responses": responses, "er_hospitals": directory}
    assert answer(
        "directory_delistings", "hpid status er_operator absent_at", **tables
    ) == [
        ("C", "dropped_out", False, at_minute(1440)),
        ("D", "never_listed", True, None),
    ]


def test_censored_episode_counts_as_at_risk_while_observed(answer):
    bed_counts = {"A": [0, 1], "B": [0, 0], "C": [0, 0, 1], "D": [0, 0, 0, 0]}
    rows = [
        make_observation(hpid, 5 * n, hvec=beds)
        for hpid in bed_counts
        for n, beds in enumerate(bed_counts[hpid])
    ]
    assert answer(
        "saturation_recovery", "minutes watched recovered probability", rows
    ) == [
        (5, 4, 1, 0.25),
        (10, 2, 1, 0.625),
        (15, 1, 0, 0.625),
    ]


def test_province_lookup_prefers_address_over_phone(answer):
    rows = [
        make_observation("a ", 0, hvec=0, region="기타"),
        make_observation("B", 1, hvec=5, region="충남"),
        make_observation("C", 2),
    ]
    directory = [{"hpid": "A", "duty_addr": "(31151) 충청남도 천안시"}]
    columns = "province total_hospitals placed_by_address avg_beds saturation_pct"
    assert answer(
        "hourly_status_by_province", columns, rows, er_hospitals=directory
    ) == [
        ("기타", 1, 0, None, 0.0),
        ("충남", 2, 1, 2.5, 50.0),
    ]


def test_most_frequent_id_spelling_is_canonical(answer):
    rows = [
        make_observation(hpid, 0) for hpid in ("A1", "a1", "a1", " A1", "A2", "", None)
    ]
    assert answer(
        "hospital_id_spellings", "hpid observations usual_hpid spellings", rows
    ) == [
        (" A1", 1, "a1", 3),
        ("A1", 1, "a1", 3),
        ("a1", 2, "a1", 3),
    ]


def test_missing_region_is_backfilled_from_nearest_phone(answer):
    rows = [make_observation("A", 0, duty_tel=phone) for phone in (None, "051-1", None)]
    rows += [make_observation("A", 9000, duty_tel="")]
    rows += [
        make_observation("A", 9001),
        make_observation("B", 0),
        make_observation("", 0),
        make_observation("", 1, duty_tel="02", region="제주"),
    ]
    directory = [{"hpid": "A", "duty_tel": "031-1"}, {"hpid": "", "duty_tel": "02"}]
    columns = "id region region_source"
    actual = answer("realtime_region_backfill", columns, rows, er_hospitals=directory)
    assert [row[1:] for row in actual] == [
        ("부산", "later_row"),
        ("부산", "own_phone"),
        ("기타", "later_row"),
        ("기타", "own_phone"),
        ("경기", "directory"),
        ("기타", "none"),
        ("기타", "none"),
        ("제주", "stored"),
    ]
