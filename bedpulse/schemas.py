"""Schemas and column length limits for the stored tables.

Every timestamp is a `timestamp_ntz`. Observations and marts use Korean local time; the topic, the
raw API responses, the scheduler runs and the hospital directory use UTC.
"""

ER_REALTIME = """
    id bigint, hpid string, hpname string, hvec int, hvoc int, hvgc int,
    hvctayn string, hvmriayn string, hvangioayn string, hvventiayn string,
    notice_msg string, data_type string, created_at timestamp_ntz, duty_tel string, region string
"""

ER_HOSPITALS = """
    hpid string, hpname string, duty_addr string, duty_tel string, duty_eryn string,
    wgs84_lat decimal(10,7), wgs84_lon decimal(10,7), hpbdn int,
    mk_stroke string, mk_cardiac string, mk_trauma string, mk_pediatric string,
    region string, updated_at timestamp_ntz
"""

# These types fit the mean of any 32-bit counts and billions of observations per hour.
# Narrower decimal and integer types in existing files are widened on read.
HOURLY_METRICS = """
    stat_hour timestamp_ntz, region string, avg_beds decimal(12,2),
    zero_count bigint, total_hospitals bigint, saturation_pct decimal(5,2)
"""

ER_HOURLY_STATUS = f"id bigint, {HOURLY_METRICS}, created_at timestamp_ntz"

HOURLY_RUNS = """
    run_id bigint, run_type string,
    data_interval_start timestamp_ntz, data_interval_end timestamp_ntz, started_at timestamp_ntz
"""

BED_TOPIC = "topic_partition bigint, topic_offset bigint, logged_at timestamp_ntz, payload binary"

RESPONSES = """
    response_id bigint, collector_id bigint, fetched_at timestamp_ntz, http_status int, body string
"""

MESSAGE_RESPONSES = f"{RESPONSES}, hpid string, refreshed_at timestamp_ntz"

TABLES = {
    "er_realtime": ER_REALTIME,
    "er_hospitals": ER_HOSPITALS,
    "er_hourly_status": ER_HOURLY_STATUS,
    "hourly_runs": HOURLY_RUNS,
    "bed_topic": BED_TOPIC,
    "bed_responses": RESPONSES,
    "message_responses": MESSAGE_RESPONSES,
    "directory_responses": RESPONSES,
}

# hvec is the number of available emergency beds; it is negative when over capacity.
BED_COUNTS = ("hvec", "hvoc", "hvgc")

# Y/N availability column for each equipment type.
EQUIPMENT_FLAGS = {
    "ct": "hvctayn",
    "mri": "hvmriayn",
    "angiography": "hvangioayn",
    "ventilator": "hvventiayn",
}

# Directory column indicating whether a hospital accepts each patient category.
CAPABILITY_FLAGS = {
    "stroke": "mk_stroke",
    "cardiac": "mk_cardiac",
    "trauma": "mk_trauma",
    "pediatric": "mk_pediatric",
}

# Maximum string length per column in the relational database, in code points.
OBSERVATION_LIMITS = {
    "hpid": 20,
    "hpname": 100,
    **dict.fromkeys(EQUIPMENT_FLAGS.values(), 10),
    "data_type": 20,
    "duty_tel": 20,
}
DIRECTORY_LIMITS = {
    "hpid": 20,
    "hpname": 100,
    "duty_addr": 200,
    "duty_tel": 20,
    "duty_eryn": 10,
    **dict.fromkeys(CAPABILITY_FLAGS.values(), 10),
}

# Schemas and string length limits for the relational copies of the directory and the mart.
RELATIONAL_TABLES = {
    "er_hospitals": (ER_HOSPITALS, {**DIRECTORY_LIMITS, "region": 50}),
    "er_hourly_status": (
        """
        id bigint, stat_hour timestamp_ntz, region string, avg_beds decimal(5,2), zero_count int,
        total_hospitals int, saturation_pct decimal(5,2), created_at timestamp_ntz
        """,
        {"region": 20},
    ),
}
