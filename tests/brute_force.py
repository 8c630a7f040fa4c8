"""Row-by-row reference implementations of the XML queries, using Python's built-in XML parser."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from operator import itemgetter
from xml.etree import ElementTree

from bedpulse.schemas import TABLES
from tests.support import read_rows

KST_OFFSET = timedelta(hours=9)
COUNTS = ("hvec", "hvoc", "hvgc")
FLAGS = ("hvctayn", "hvmriayn", "hvangioayn", "hvventiayn")

# Maps each directory column to its XML tag and maximum length (string columns only).
DIRECTORY_FIELDS = {
    "hpid": ("hpid", 20),
    "hpname": ("dutyName", 100),
    "duty_addr": ("dutyAddr", 200),
    "duty_tel": ("dutyTel3", 20),
    "duty_eryn": ("dutyEryn", 10),
    "wgs84_lat": ("wgs84Lat", None),
    "wgs84_lon": ("wgs84Lon", None),
    "hpbdn": ("hpbdn", None),
    "mk_stroke": ("MKioskTy1", 10),
    "mk_cardiac": ("MKioskTy3", 10),
    "mk_trauma": ("MKioskTy25", 10),
    "mk_pediatric": ("MKioskTy10", 10),
}
KNOWN_TAGS = {
    "bed": {"hpid", "dutyName", "dutyTel3", *COUNTS, *FLAGS},
    "message": {"hpid", "symBlkMsg"},
    "directory": {tag for tag, _ in DIRECTORY_FIELDS.values()},
}


def select_columns(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def floor_hour(time: datetime) -> datetime:
    return time.replace(minute=0, second=0, microsecond=0)


def round_half_up(number: Decimal, places: int) -> float:
    return float(number.quantize(Decimal(10) ** -places, ROUND_HALF_UP))


def read_integer(text: str) -> tuple[int | None, str | None]:
    """Parse a 32-bit integer, returning `(value, None)` or `(None, error_code)`."""
    if not re.fullmatch(r"[+-]?[0-9]+", text.strip()):
        return None, "not_number"
    return (
        (int(text), None) if -(2**31) <= int(text) < 2**31 else (None, "out_of_range")
    )


def read_degrees(text: str) -> tuple[float | None, str | None]:
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None, "not_number"
    if Decimal(text).copy_abs() >= Decimal("999.99999995"):
        return None, "out_of_range"
    return round_half_up(Decimal(text), 7), None


def judged(row: dict) -> dict:
    try:
        root = ElementTree.fromstring(row["body"] or "")
        code = root.findtext("header/resultCode")
    except ElementTree.ParseError:
        root = code = None
    checks = {
        "no_response": row["http_status"] is None,
        "http_error": (row["http_status"] or 0) >= 400,
        "malformed": root is None,
        "no_code": not code,
        "api_error": code not in ("00", "0000"),
        "good": True,
    }
    outcome = next(name for name, applies in checks.items() if applies)
    is_success = outcome == "good"
    is_api_error = outcome in ("no_code", "api_error")
    elements = root.findall("body/items/item") if is_success else []
    return {
        **row,
        "outcome": outcome,
        "good": is_success,
        "result_code": code if outcome in ("good", "api_error") else None,
        "result_msg": (
            root.findtext("header/resultMsg", "알 수 없음") if is_api_error else None
        ),
        "total_count": (
            read_integer(root.findtext("body/totalCount", ""))[0]
            if is_success
            else None
        ),
        "items": [
            {child.tag: child.text or "" for child in reversed(item)}
            for item in elements
        ],
    }


@cache
def answers(data_dir: str, feed: str) -> list[dict]:
    """Return a feed's parsed responses, deduplicated by ID and sorted oldest first."""
    rows_by_id = {
        row["response_id"]: row for row in read_rows(data_dir, f"{feed}_responses")
    }
    return sorted(
        map(judged, rows_by_id.values()), key=itemgetter("fetched_at", "response_id")
    )


def hospitals_in(answer: dict) -> int:
    return len({item["hpid"] for item in answer["items"] if item.get("hpid")})


def response_gate(data_dir):
    columns = ("response_id", "collector_id", "fetched_at", "outcome", "result_code")
    for feed in KNOWN_TAGS:
        for response in answers(data_dir, feed):
            yield {"feed": feed, **select_columns(response, *columns)}


def api_error_messages(data_dir):
    def get_error_key(response: dict) -> tuple:
        day = (response["fetched_at"] + KST_OFFSET).date()
        return day, response["result_code"] or "", response["result_msg"]

    for feed in KNOWN_TAGS:
        errors = [
            response
            for response in answers(data_dir, feed)
            if response["result_msg"] is not None
        ]
        for key, calls in group_by(errors, get_error_key).items():
            yield {
                "feed": feed,
                **dict(zip(("call_date", "result_code", "result_msg"), key)),
                "refusals": len(calls),
                "collectors": len({call["collector_id"] for call in calls}),
                "first_seen": calls[0]["fetched_at"],
                "last_seen": calls[-1]["fetched_at"],
            }


def feed_completeness_audit(data_dir):
    for feed in ("bed", "directory"):
        for response in answers(data_dir, feed):
            total = response["total_count"]
            item_count = len(response["items"])
            if response["good"]:
                yield {
                    "feed": feed,
                    **select_columns(response, "response_id", "total_count"),
                    "item_count": item_count,
                    "missing_items": (
                        None if total is None else max(total - item_count, 0)
                    ),
                    "truncated": None if total is None else total > item_count,
                }


def feed_tag_profile(data_dir):
    for feed, known_tags in KNOWN_TAGS.items():
        items = [
            (item, r["fetched_at"])
            for r in answers(data_dir, feed)
            for item in r["items"]
        ]
        for tag in {tag for item, _ in items for tag in item}:
            texts, times = zip(
                *[(item[tag], time) for item, time in items if tag in item]
            )
            yield {
                "feed": feed,
                "tag": tag,
                "items_with_tag": len(texts),
                "blank_items": sum(not text.strip() for text in texts),
                "present_pct": 100 * len(texts) / len(items),
                "first_seen": min(times),
                "last_seen": max(times),
                "expected": tag in known_tags,
            }


def bed_feed_items(data_dir):
    for response in answers(data_dir, "bed"):
        ids = [item.get("hpid", "") for item in response["items"]]
        for item_no, (hpid, item) in enumerate(zip(ids, response["items"]), 1):
            flags = {tag: item.get(tag, "").strip() for tag in FLAGS}
            disposition = "superseded" if hpid in ids[item_no:] else "kept"
            yield {
                **select_columns(response, "response_id", "collector_id", "fetched_at"),
                "item_no": item_no,
                "hpid": hpid,
                "hpname": item.get("dutyName", ""),
                "duty_tel": item.get("dutyTel3", ""),
                **{tag: read_integer(item.get(tag, ""))[0] for tag in COUNTS},
                **{
                    tag: flag if flag in ("Y", "N") else ""
                    for tag, flag in flags.items()
                },
                "disposition": disposition if hpid else "no_id",
            }


def notice_feed_load(data_dir):
    request_key = itemgetter("collector_id", "refreshed_at", "hpid")
    for *_, response in group_by(answers(data_dir, "message"), request_key).values():
        notices = (
            item["symBlkMsg"] for item in response["items"] if "symBlkMsg" in item
        )
        yield {
            **select_columns(response, "collector_id", "refreshed_at", "hpid"),
            "notice_msg": next(notices, ""),
            "answered": response["good"],
        }


@cache
def _notices_by_collector(data_dir: str) -> dict[int, list[dict]]:
    return group_by(notice_feed_load(data_dir), itemgetter("collector_id"))


def snapshot_at(data_dir: str, collector: int, as_of: datetime) -> list[dict]:
    notices = [
        n
        for n in _notices_by_collector(data_dir)[collector]
        if n["refreshed_at"] <= as_of
    ]
    latest_refresh = max((notice["refreshed_at"] for notice in notices), default=None)
    return [notice for notice in notices if notice["refreshed_at"] == latest_refresh]


def bed_feed_publish(data_dir):
    for item in bed_feed_items(data_dir):
        snapshot = snapshot_at(data_dir, item["collector_id"], item["fetched_at"])
        notices = {notice["hpid"]: notice["notice_msg"] for notice in snapshot}
        if item["disposition"] == "kept":
            yield {
                **select_columns(
                    item, "response_id", "hpid", "hpname", *COUNTS, *FLAGS, "duty_tel"
                ),
                "notice_msg": notices.get(item["hpid"], ""),
                "data_type": "er_realtime",
                "created_at": item["fetched_at"].isoformat(),
            }


def notice_cache_age(data_dir):
    for poll in answers(data_dir, "bed"):
        if not poll["good"]:
            continue
        row = select_columns(poll, "response_id", "collector_id", "fetched_at")
        names = (
            "refreshed_at",
            "age_seconds",
            "snapshot_hospitals",
            "failed_hospitals",
            "overdue",
        )
        values = (None, None, None, None, True)
        if snapshot := snapshot_at(data_dir, poll["collector_id"], poll["fetched_at"]):
            refreshed_at = snapshot[0]["refreshed_at"]
            age = (poll["fetched_at"] - refreshed_at).total_seconds()
            failed_count = sum(not notice["answered"] for notice in snapshot)
            values = (refreshed_at, age, len(snapshot), failed_count, age > 3600)
        yield row | dict(zip(names, values))


def notice_refresh_schedule(data_dir):
    refreshes = defaultdict(list)
    daily_calls = Counter()
    for poll in filter(hospitals_in, answers(data_dir, "bed")):
        collector = poll["collector_id"]
        time = poll["fetched_at"]
        if not refreshes[collector] or time - refreshes[collector][-1] > timedelta(
            hours=1
        ):
            refreshes[collector].append(time)
            quota_key = (collector, (time + KST_OFFSET).date())
            daily_calls[quota_key] += hospitals_in(poll)
            yield {
                **select_columns(poll, "collector_id", "response_id", "fetched_at"),
                "refresh_no": len(refreshes[collector]),
                "api_calls": hospitals_in(poll),
                "calls_today": daily_calls[quota_key],
                "over_quota": daily_calls[quota_key] > 1000,
            }


def stream_feed_health(data_dir):
    responses = answers(data_dir, "bed")
    by_hour = group_by(
        responses, lambda poll: (poll["collector_id"], floor_hour(poll["fetched_at"]))
    )
    for (collector, hour), polls in by_hour.items():
        yield {
            "collector_id": collector,
            "poll_hour": hour,
            "polls": len(polls),
            "failed_polls": sum(not poll["good"] for poll in polls),
            "empty_polls": sum(
                poll["good"] and not hospitals_in(poll) for poll in polls
            ),
            "event_count": sum(map(hospitals_in, polls)),
            "last_success": max(
                (p["fetched_at"] for p in polls if hospitals_in(p)), default=None
            ),
        }


def collector_outages(data_dir):
    outages, open_outages = [], {}
    poll_groups = group_by(
        answers(data_dir, "bed"), itemgetter("collector_id", "fetched_at")
    )
    for (collector, time), polls in poll_groups.items():
        if any(poll["good"] for poll in polls):
            open_outages.pop(collector, {})["recovered_at"] = time
            continue
        if collector not in open_outages:
            new_outage = {
                "collector_id": collector,
                "started_at": time,
                "recovered_at": None,
            }
            open_outages[collector] = new_outage | {"failed_polls": 0, "timeouts": 0}
            outages.append(open_outages[collector])
        open_outages[collector]["last_failed_at"] = time
        open_outages[collector]["failed_polls"] += len(polls)
        open_outages[collector]["timeouts"] += sum(
            poll["http_status"] is None for poll in polls
        )
    return outages


def directory_delistings(data_dir):
    entries = {}
    for response in answers(data_dir, "directory"):
        collector = response["collector_id"]
        time = response["fetched_at"]
        for item in response["items"]:
            if hpid := item.get("hpid", "").strip():
                entries[hpid] = {
                    "hpid": hpid,
                    "collector_id": collector,
                    "last_listed_at": time,
                }
        if response["items"] and len(response["items"]) >= (
            response["total_count"] or 0
        ):
            for entry in entries.values():
                if (
                    entry["collector_id"] == collector
                    and entry["last_listed_at"] < time
                ):
                    entry["absent_at"] = time
    er_flags = {
        row["hpid"]: row["duty_eryn"] == "1"
        for row in read_rows(data_dir, "er_hospitals")
    }
    null_fields = dict.fromkeys(["collector_id", "last_listed_at", "absent_at"])
    delistings = [
        {**entry, "status": "dropped_out"}
        for entry in entries.values()
        if "absent_at" in entry
    ]
    delistings += [
        {"hpid": hpid, "status": "never_listed", **null_fields}
        for hpid in er_flags.keys() - entries
    ]
    return [
        {**entry, "er_operator": er_flags.get(entry["hpid"], False)}
        for entry in delistings
    ]


def _parse_directory_items(data_dir):
    """Yield each item's source metadata and per-column `(text, value, error)`, oldest first."""
    for response in answers(data_dir, "directory"):
        for item_no, item in enumerate(response["items"], 1):
            fields = {}
            for name, (tag, max_length) in DIRECTORY_FIELDS.items():
                text = item.get(tag, "").strip()
                if max_length:
                    fields[name] = (
                        text,
                        text,
                        "too_long" if len(text) > max_length else None,
                    )
                else:
                    fields[name] = (
                        text,
                        *(read_integer if name == "hpbdn" else read_degrees)(text),
                    )
            yield {
                **select_columns(response, "response_id", "fetched_at"),
                "item_no": item_no,
            }, fields


def _build_directory_entry(fields: dict) -> dict:
    values = {name: value for name, (_, value, _) in fields.items()}
    return values | {"region": values["duty_addr"][:2]}


def _valid_directory_entries(data_dir):
    for metadata, fields in _parse_directory_items(data_dir):
        if all(error != "too_long" for _, _, error in fields.values()):
            yield _build_directory_entry(fields) | {
                "updated_at": metadata["fetched_at"]
            }


def _read_directory_entries(data_dir):
    for row in read_rows(data_dir, "er_hospitals"):
        yield {
            name: float(value) if isinstance(value, Decimal) else value
            for name, value in row.items()
        }


def directory_feed_items(data_dir):
    return [
        metadata | _build_directory_entry(fields)
        for metadata, fields in _parse_directory_items(data_dir)
    ]


def directory_limit_check(data_dir):
    for metadata, fields in _parse_directory_items(data_dir):
        for name, (text, _, error) in fields.items():
            if text and error:
                violation = {"column_name": name, "problem": error, "bad_value": text}
                yield select_columns(metadata, "response_id", "item_no") | violation


def directory_daily_upsert(data_dir):
    entries = [*_read_directory_entries(data_dir), *_valid_directory_entries(data_dir)]
    return {entry["hpid"]: entry for entry in entries}.values()


def directory_history(data_dir):
    fetched = {
        (entry["hpid"], entry["updated_at"]): entry
        for entry in _valid_directory_entries(data_dir)
    }
    entries = [*_read_directory_entries(data_dir), *fetched.values()]
    for snapshots in group_by(entries, itemgetter("hpid")).values():
        versions = []
        for previous, current in zip([snapshots[0], *snapshots], snapshots):
            changed = sorted(
                name
                for name in [*DIRECTORY_FIELDS, "region"]
                if current[name] != previous[name]
            )
            if versions and not changed:
                continue
            if versions:
                versions[-1]["valid_to"] = current["updated_at"]
            versions.append(
                {
                    **select_columns(
                        current, "hpid", "hpname", "duty_addr", "duty_tel", "duty_eryn"
                    ),
                    "version_no": len(versions) + 1,
                    "valid_from": current["updated_at"],
                    "valid_to": None,
                    "changed_columns": ",".join(changed),
                }
            )
        yield from versions


def feeds_to_hourly_status(data_dir):
    regions = {
        entry["hpid"]: entry["region"] for entry in directory_daily_upsert(data_dir)
    }
    valid_items = [
        item for item in bed_feed_items(data_dir) if item["disposition"] == "kept"
    ]
    matched_items = [item for item in valid_items if item["hpid"] in regions]
    by_hour = group_by(
        matched_items,
        lambda i: (floor_hour(i["fetched_at"] + KST_OFFSET), regions[i["hpid"]]),
    )
    for (hour, region), items in by_hour.items():
        counts = [item["hvec"] for item in items if item["hvec"] is not None]
        saturated_count = sum(count <= 0 for count in counts)
        yield {
            "stat_hour": hour,
            "region": region,
            "avg_beds": (
                round_half_up(Decimal(sum(counts)) / len(counts), 2) if counts else None
            ),
            "zero_count": saturated_count,
            "total_hospitals": len(items),
            "saturation_pct": round_half_up(
                Decimal(100 * saturated_count) / len(items), 1
            ),
        }


def relational_store_sync(data_dir):
    directory_limits = {
        name: limit for name, (_, limit) in DIRECTORY_FIELDS.items() if limit
    }
    tables = {
        "er_hospitals": directory_limits | {"region": 50},
        "er_hourly_status": {"region": 20},
    }
    decimals = dict.fromkeys(["wgs84_lat", "wgs84_lon"], (10, 7))
    decimals |= dict.fromkeys(["avg_beds", "saturation_pct"], (5, 2))
    for table, limits in tables.items():
        rows = read_rows(data_dir, table)
        valid_rows = [
            row for row in rows if all(len(row[n] or "") <= limits[n] for n in limits)
        ]
        for name in re.findall(r"(\w+) [a-z]", TABLES[table]):
            values = [row[name] for row in valid_rows if row[name] is not None]
            size, scale = decimals.get(name, (limits.get(name), None))
            yield {
                "table_name": table,
                "column_name": name,
                "declared_size": size,
                "declared_scale": scale,
                "stored_rows": len(valid_rows),
                "rejected_rows": len(rows) - len(valid_rows),
                "null_count": len(valid_rows) - len(values),
                "max_length": (
                    max(map(len, values), default=None) if name in limits else None
                ),
            }


REFERENCE_IMPLEMENTATIONS = {
    func.__name__: func
    for func in (
        response_gate,
        api_error_messages,
        relational_store_sync,
        feed_completeness_audit,
        feed_tag_profile,
        bed_feed_items,
        bed_feed_publish,
        notice_feed_load,
        notice_cache_age,
        notice_refresh_schedule,
        stream_feed_health,
        collector_outages,
        directory_delistings,
        directory_feed_items,
        directory_limit_check,
        directory_daily_upsert,
        directory_history,
        feeds_to_hourly_status,
    )
}
REFERENCE_IMPLEMENTATIONS["stream_bed_feed_publish"] = bed_feed_publish
