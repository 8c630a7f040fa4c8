"""Generators for small edge-case tables.

All data is synthetic, including the names, phone numbers, and malformed XML and JSON.
"""

import json
import random
import unicodedata
from datetime import datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape

# In the test session's time zone, a DST transition skips 02:00 to 03:00 later that night.
START = datetime(2026, 3, 7, 20)

INT_MAX = 2**31 - 1
EDGE_CASE_COUNTS = [None, None, 400, INT_MAX, -INT_MAX - 1]
DIRECTORY_HPIDS = [f"A{n:02}" for n in range(90)]
SKEWED_HPID = DIRECTORY_HPIDS[0]
EDGE_CASE_HPIDS = [
    None,
    "",
    " ",
    "a01",
    " A02",
    "A03\u3000",
    "Ä1",
    "unlisted",
    "\U0001f691",
    "\uff5e",
]
REGIONS = ["서울", "서울", "경기", "기타", "", None]
FLAGS = ["Y", "Y", "N", "", "y", None]
NOTICES = [
    "",
    None,
    "CT 점검",
    "CT 점검 ",
    'a "b" \\ \n\t\U0001f6a7 <&>\u2028',
    "긴 글 " * 900,
]
PHONES = ["02-000-0000", "031-0", "0641", "070-0", " 02-0", "03", "", None]
POLL_INTERVALS = [
    *[timedelta(minutes=5)] * 24,
    timedelta(0),
    timedelta(0),
    timedelta(minutes=15),
    timedelta(minutes=15),
    timedelta(minutes=10),
    timedelta(minutes=130),
]


def at_minute(n: float) -> datetime:
    return START + timedelta(minutes=n)


def make_xml_response(*items: str, code: str = "00", total: object = None) -> str:
    """Build an API response from the inner XML of each item."""
    items_xml = "".join(f"<item>{item}</item>" for item in items)
    count_xml = "" if total is None else f"<totalCount>{total}</totalCount>"
    return (
        '<?xml version="1.0" encoding="UTF-8"?><response>'
        f"<header><resultCode>{code}</resultCode><resultMsg>OK</resultMsg></header>"
        f"<body><items>{items_xml}</items>{count_xml}</body></response>"
    )


def make_xml_item(**fields: object) -> str:
    return "".join(
        f"<{tag}>{escape(str(text))}</{tag}>" for tag, text in fields.items()
    )


def make_topic_record(
    offset: int,
    hpid: str,
    minute: float,
    hvec: int | None,
    logged_minute: float | None = None,
) -> dict:
    """Build a valid topic record polled `minute` minutes after `START`."""
    event = {
        "hpid": hpid,
        "hvec": hvec,
        "duty_tel": "02",
        "created_at": at_minute(minute).isoformat(),
    }
    return {
        "topic_partition": 0,
        "topic_offset": offset,
        "logged_at": at_minute(minute if logged_minute is None else logged_minute),
        "payload": json.dumps(event).encode(),
    }


def _generate_timestamps(rng: random.Random, n: int) -> list[datetime]:
    """Generate timestamps on five-minute boundaries, with occasional jitter, gaps and duplicates."""
    poll_time, timestamps = START, []
    for _ in range(n):
        poll_time += rng.choice(POLL_INTERVALS)
        timestamps.append(
            poll_time + timedelta(microseconds=rng.choice([0] * 12 + [1, -1, 120_000]))
        )
    return timestamps


def _counts(rng: random.Random, n: int, repeat_prob: float) -> list[int | None]:
    counts, count = [], 0
    for _ in range(n):
        if rng.random() > repeat_prob:
            count = rng.choice([-3, -1, 0, 0, 1, 2, 5, 9, 10, 11, 12])
        counts.append(count if rng.random() < 0.98 else rng.choice(EDGE_CASE_COUNTS))
    return counts


def _generate_observations(rng: random.Random) -> list[dict]:
    series = [(SKEWED_HPID, 250, 0.2)] * 6
    series += [
        (hpid, 330, rng.choice([0.3, 0.8, 0.99])) for hpid in DIRECTORY_HPIDS[1:8]
    ]
    series += [(hpid, 4, 0) for hpid in DIRECTORY_HPIDS[8:85] + EDGE_CASE_HPIDS]
    rows = []
    for hpid, n, repeat_prob in series:
        region = rng.choice(REGIONS)
        notice = rng.choice(NOTICES)
        hvoc = rng.choice([None, 2])
        for time, count in zip(
            _generate_timestamps(rng, n), _counts(rng, n, repeat_prob)
        ):
            if rng.random() < 0.03:
                region = rng.choice(REGIONS)
                notice = rng.choice(NOTICES)
            rows.append(
                {
                    "hpid": hpid,
                    "hpname": rng.choice(["한 병원", "Other", "", None]),
                    "hvec": None if hpid == "A09" else count,
                    "hvoc": hvoc,
                    "hvgc": 7 if rng.random() < 0.99 else None,
                    **{
                        flag: rng.choice(FLAGS)
                        for flag in ("hvctayn", "hvmriayn", "hvventiayn")
                    },
                    "notice_msg": notice,
                    "data_type": "er_realtime",
                    "created_at": time,
                    "duty_tel": rng.choice(PHONES),
                    "region": "제주" if hpid == "A09" else region,
                }
            )
    end = max(row["created_at"] for row in rows)
    rows += [
        {"hpid": "A10", "created_at": end - timedelta(minutes=15), "hvec": 1},
        {"hpid": "A11", "created_at": end - timedelta(minutes=15)},
        {"created_at": end},
    ]
    rows += rng.sample(rows, 150) * 2
    ids = rng.sample(range(2**40, 2**40 + 10 * len(rows)), len(rows))
    return [{**row, "id": id_} for row, id_ in zip(rows, ids)]


def _generate_hospitals(rng: random.Random) -> list[dict]:
    def random_coordinates() -> tuple:
        spread = rng.choice([0, 3, 400_000, 1_500_000, 14_000_000])
        nearby_coords = [
            Decimal(center + rng.randint(-spread, spread)) / 10**7
            for center in (375 * 10**6, 127 * 10**7)
        ]
        edge_cases = [
            (None, None),
            (0, 0),
            (127, 37),
            (33, 124),
            (39, 132),
            (48, 2),
            (37, None),
        ]
        return nearby_coords if rng.random() < 0.85 else rng.choice(edge_cases)

    def random_name() -> str | None:
        number = rng.randrange(6)
        return rng.choice(
            [f"Clinic {number}", f"CLINIC\u3000{number}", "Ä", "ä", " ", None]
        )

    def random_phone() -> str | None:
        number = rng.randrange(45)
        return rng.choice([f"02-{number}", f"(02) {number}", "없음", "٣", None])

    addresses = [
        "서울특별시 중구 1",
        "서울특별시  중구",
        "서울특별시 종로구",
        "부산 중구",
        "경기도 수원시",
        "경기 수원시",
        "서울",
        "(01234) 충청북도\u3000청주시",
        unicodedata.normalize("NFD", "경상남도 창원시 1"),
        "어딘가 중구",
        "",
        None,
    ]
    return [
        {
            "hpid": hpid,
            "hpname": random_name(),
            "duty_addr": (address := rng.choice(addresses)),
            "duty_tel": random_phone(),
            "duty_eryn": rng.choice(["1"] * 12 + ["2", " 1", None]),
            **dict(zip(("wgs84_lat", "wgs84_lon"), random_coordinates())),
            **{
                f"mk_{kind}": rng.choice(FLAGS)
                for kind in ("stroke", "cardiac", "trauma")
            },
            "region": rng.choice([address and address[:2]] * 5 + [None]),
            "updated_at": rng.choice([at_minute(-9000), at_minute(9000)]),
        }
        for hpid in [*DIRECTORY_HPIDS, "", "ä1", "a02 "]
    ]


def _generate_mart_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "id": id_,
            "stat_hour": at_minute(60 * rng.randrange(-6, 30)),
            "region": rng.choice(["서울", "", "강원", None]),
            "avg_beds": rng.choice(
                [None, Decimal("1.25"), Decimal("1.25"), Decimal("-3.10")]
            ),
            "zero_count": 0,
            "total_hospitals": rng.choice([0, 12, 12, 12]),
            "saturation_pct": rng.choice([Decimal(0), Decimal(0), Decimal("12.5")]),
            "created_at": at_minute(rng.randrange(2)),
        }
        for id_ in range(200)
    ]


def _generate_runs(rng: random.Random) -> list[dict]:
    starts = [rng.randrange(-24, 50) * 30 for _ in range(30)]
    return [
        {
            "run_id": run_id,
            "run_type": "manual",
            "data_interval_start": at_minute(start),
            "data_interval_end": at_minute(
                start + rng.choice([60, 60, 0, 29.9, -120, 200])
            ),
            "started_at": at_minute(rng.randrange(3)),
        }
        for run_id, start in enumerate(starts)
    ]


def _generate_payload(
    rng: random.Random, hpid: str | None, created_at: datetime, bed_count: int | None
) -> bytes | None:
    event = {
        "hpid": hpid,
        "hpname": rng.choice(["한 병원", "{a} b"]),
        "hvec": bed_count,
        "hvoc": 1,
        "hvctayn": rng.choice(FLAGS),
        "duty_tel": rng.choice(PHONES),
        "notice_msg": rng.choice(NOTICES[:5]),
        "created_at": created_at.isoformat(),
    }
    counts = ["7", "", 3.0, True, 2**31, [1], {"a": 1}]
    timestamps = [
        f"2026-03-07T21:00:{suffix}"
        for suffix in ("00Z", "00.1234567", "00.5", "60", "00\n")
    ]
    timestamps += ["2026-02-30T01:00:00", "2026-03-07 21:00:00", "2026-03-07T24:00:00"]
    edge_case_overrides = [
        *[{name: value} for name in ("hvec", "hvgc") for value in counts],
        *[
            {"created_at": text}
            for text in (*timestamps, None, "1969-12-31T14:59:59.5")
        ],
        {"hpid": 42},
        {"HVEC": 3, "_unfit": "x", "previous": {"hpid": "none"}},
        {"hpname": "가" * 100},
        {"hpname": "가" * 101},
        {"hvmriayn": "\U0001f6a7" * 10},
        {"hvmriayn": "Y" * 11},
    ]
    if rng.random() < 0.25:
        event |= rng.choice(edge_case_overrides)
    text = json.dumps(
        event, ensure_ascii=rng.random() < 0.2, indent=rng.choice([None] * 5 + [1])
    )
    edge_case_payloads = [
        *(
            f"[{text}]",
            f"{text} x",
            text + text,
            f"{text},{text}",
            f" \n{text}\r\n",
            f"{text}]",
        ),
        *(
            text[:-1],
            text[:25],
            text.replace('"', "'"),
            "",
            " ",
            "null",
            "7",
            '"}"',
            "{}",
            "ping",
        ),
    ]
    if rng.random() < 0.85:
        return text.encode()
    return rng.choice(
        [
            None,
            b'{"hpid": "\xff"}',
            *[payload.encode() for payload in edge_case_payloads],
        ]
    )


def _topic(rng: random.Random) -> list[dict]:
    series = [(hpid, 60) for hpid in [SKEWED_HPID] * 5 + DIRECTORY_HPIDS[1:9]] + [
        (hpid, 8) for hpid in EDGE_CASE_HPIDS
    ]
    messages = [
        (time, _generate_payload(rng, hpid, time, count))
        for hpid, n in series
        for time, count in zip(_generate_timestamps(rng, n), _counts(rng, n, 0.4))
    ]
    messages += rng.sample(messages, 60)
    rng.shuffle(messages)
    offsets = {0: 4090, 1: 2**33, 2**35: 0}
    records = []
    for time, payload in messages:
        partition = rng.choice([0, *offsets])
        offsets[partition] += rng.choice([1] * 30 + [2, 4096, 10_000])
        lag = timedelta(
            seconds=rng.choice(
                [-20, 0, 300, 300.000001, 7000, rng.random(), rng.random()]
            )
        )
        records.append(
            {
                "topic_partition": partition,
                "topic_offset": offsets[partition],
                "logged_at": time + lag,
                "payload": payload,
            }
        )
    return records


def _generate_xml_item(rng: random.Random, values_by_tag: dict[str, list]) -> str:
    """Generate an item with tags that may be missing, empty, duplicated, or vary in case or syntax."""
    if rng.random() < 0.04:
        return ""
    children = []
    for tag, values in values_by_tag.items():
        text = rng.choice(values)
        other_text = rng.choice(values)
        edge_cases = [
            "",
            f"<{tag}/>",
            f"\n  {make_xml_item(**{tag: text})}\n  {make_xml_item(**{tag: other_text})}\n",
            make_xml_item(**{tag.swapcase(): other_text, tag: text}),
            make_xml_item(**{tag.upper(): other_text, "extra-1": other_text}),
            f"<{tag}><![CDATA[{text}]]></{tag} >",
            f"<{tag}><![CDATA[<HPID> </response> </item>]]></{tag}>",
            f"<{tag}>&#32;<!-- </a--></{tag}>",
        ]
        children.append(
            make_xml_item(**{tag: text})
            if rng.random() < 0.85
            else rng.choice(edge_cases)
        )
    return "".join(children)


def _generate_response(rng: random.Random, items: list[str]) -> dict:
    valid_xml = make_xml_response(
        *items, total=rng.choice([len(items), 9, " +12\n", -INT_MAX, "x", "", None])
    )
    edge_case_bodies = [
        *(
            None,
            "",
            " ",
            "busy",
            valid_xml[:-1],
            valid_xml[:-11],
            valid_xml[:90],
            valid_xml.replace("OK", "A & B"),
        ),
        *(
            f" {valid_xml}",
            f"\ufeff{valid_xml}",
            f"{valid_xml}x",
            f"{valid_xml}<a/>",
            valid_xml + valid_xml[38:],
        ),
        f"{valid_xml}\n<!-- end -->\n",
        *(
            "<html><body><p>down</p></body></html>",
            "<!DOCTYPE html><html a='>'/>",
            "<p><p/><p></p></p>",
        ),
        *(
            valid_xml.replace("resultCode", "resultcode"),
            valid_xml.replace("<item>", "\n  <item>"),
        ),
        *[
            make_xml_response(*items, code=code)
            for code in ("0000", "0", "000", " 00", "", " ", "22")
        ],
    ]
    status = rng.choice([200] * 25 + [399, 400, 503, None])
    return {
        "http_status": status,
        "body": valid_xml if rng.random() < 0.65 else rng.choice(edge_case_bodies),
    }


def _generate_landing_rows(rng: random.Random, responses: list[dict]) -> list[dict]:
    ids = rng.sample(range(2**33, 2**33 + 9999), len(responses))
    rows = [{**response, "response_id": id_} for response, id_ in zip(responses, ids)]
    return rows + rng.sample(rows, 15) + rows[:1] * 20


_NUMBER_TEXTS = [
    *("3", "-2", "0", " 12 ", "+5", "007", "\u30004\n", str(INT_MAX)),
    *("3.5", "1,200", "1_0", "٣", "", "-", str(2**31)),
]


def _generate_bed_responses(rng: random.Random) -> list[dict]:
    values_by_tag = {
        "hpid": [*DIRECTORY_HPIDS[:4], "new", "", " ", "A01 "],
        "dutyName": ["한 병원", " A&B <본원> ", "null"],
        "dutyTel3": PHONES[:-1],
        **dict.fromkeys(["hvec", "hvoc", "hvgc"], _NUMBER_TEXTS),
        **dict.fromkeys(
            ["hvctayn", "hvventiayn"], ["Y", "N", "y", "\xa0Y\t", "YN", ""]
        ),
    }
    responses = [
        {"collector_id": collector, "fetched_at": time}
        | _generate_response(
            rng,
            [_generate_xml_item(rng, values_by_tag) for _ in range(rng.randrange(6))],
        )
        for collector, n in ((1, 150), (1, 60), (2, 50), (2**34, 10))
        for time in _generate_timestamps(rng, n)
    ]
    large_page = make_xml_response(*[make_xml_item(hpid=f"L{n}") for n in range(500)])
    responses += [
        {
            "collector_id": 3,
            "fetched_at": at_minute(minute),
            "http_status": 200,
            "body": large_page,
        }
        for minute in (900, 961, 1022, 1140)
    ]
    return _generate_landing_rows(rng, responses)


def _generate_message_responses(rng: random.Random) -> list[dict]:
    values_by_tag = {"hpid": DIRECTORY_HPIDS[:2], "symBlkMsg": [" ", "", *NOTICES[2:]]}
    responses = [
        {
            "collector_id": collector,
            "refreshed_at": at_minute(minute),
            "fetched_at": at_minute(minute + rng.randrange(2)),
            "hpid": rng.choice([*DIRECTORY_HPIDS[:4], "A01 "]),
        }
        | _generate_response(
            rng,
            [_generate_xml_item(rng, values_by_tag) for _ in range(rng.randrange(4))],
        )
        for collector in (1, 2)
        for minute in (30, 90, 90.5, 240, 700)
        for _ in range(9)
    ]
    return _generate_landing_rows(rng, responses)


def _generate_directory_responses(rng: random.Random) -> list[dict]:
    coordinates = ["37.5", " 37.12345675 ", "-0.00000005", "3.75e1", ".5", "5."]
    coordinates += ["1e3", "999.99999995", "999.99999994"]
    coordinates += [
        "nan",
        "Infinity",
        "37,5",
        "1d",
        "0x1p3",
        "",
        "0e99",
        "1e-999999999",
        "1e999999999",
    ]
    values_by_tag = {
        "hpid": [*DIRECTORY_HPIDS[:5], " A01\xa0", "new", "", "x" * 20, "x" * 21],
        "dutyName": ["한 병원"] * 8 + ["\u3000" + "가" * 100, "가" * 101],
        "dutyAddr": [
            "서울특별시 중구",
            " 충청남도  천안시\n",
            "\U0001f691",
            "\u1109\u1165\u110b",
        ],
        "dutyEryn": ["1", " 1 ", "2"],
        "wgs84Lat": coordinates,
        "wgs84Lon": coordinates,
        "hpbdn": _NUMBER_TEXTS,
        "MKioskTy1": ["Y"] * 9 + ["N" * 11],
        "MKioskTy10": ["Y", "y"],
    }

    def generate_items() -> list[str]:
        persistent_item = make_xml_item(
            hpid="steady", dutyName=rng.choice(["old", "old", "new"])
        )
        transient_item = make_xml_item(hpid=f"P{rng.randrange(40)}")
        return [
            persistent_item,
            transient_item,
            *[_generate_xml_item(rng, values_by_tag) for _ in range(rng.randrange(7))],
        ]

    responses = [
        {
            "collector_id": n % 3,
            "fetched_at": at_minute(rng.randrange(4) * 1440 + rng.randrange(6) / 2000),
        }
        | _generate_response(rng, generate_items())
        for n in range(90)
    ]
    return _generate_landing_rows(rng, responses)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generators = {
        "er_realtime": _generate_observations,
        "er_hospitals": _generate_hospitals,
        "er_hourly_status": _generate_mart_rows,
        "hourly_runs": _generate_runs,
        "bed_topic": _topic,
        "bed_responses": _generate_bed_responses,
        "message_responses": _generate_message_responses,
        "directory_responses": _generate_directory_responses,
    }
    return {
        name: generate(random.Random(seed)) for name, generate in generators.items()
    }
