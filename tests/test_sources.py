"""Test reading events, API responses and topics. The malformed JSON and XML inputs are synthetic."""

import json
import re
import time
from datetime import datetime
from unittest.mock import patch

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from bedpulse.sources.events import decode_events, parse_events
from bedpulse.sources.responses import classify_responses, parse_responses
from bedpulse.sources.topic import FolderTopic, KafkaTopic, resolve_topic
from tests.brute_force import judged
from tests.odd_rows import make_xml_response, make_xml_item


def generate_corrupted_variants(text: str, insert_chars: str) -> set[str]:
    """Return variants of `text` with a truncation, deletion or insertion at each position."""
    variants = set()
    for n in range(len(text) + 1):
        prefix, suffix = text[:n], text[n:]
        variants |= {
            prefix,
            prefix + suffix[1:],
            *[prefix + char + suffix for char in insert_chars],
        }
    return variants


def test_decode_events_preserves_valid_fields(spark):
    expected = {
        '{"hpid": "A", "hvec": 7, "more": {"hvec": 1}}': ("A", 7),
        '{"hvec": "7", "hpid": 5}': ("5", None),
        '{"hpid": "A", "hvec": 3.0}': ("A", None),
        '{"hpid": "A", "hvec": 99999999999}': ("A", None),
        '{"HPID": "A", "hvec": -1}': (None, -1),
        **dict.fromkeys(
            ['[{"hvec": 7}]', '{"hvec": 7} x', '{"hvec": 7', "", None], (None, None)
        ),
    }
    raw_df = spark.createDataFrame([(payload,) for payload in expected], "sent string")
    events = decode_events(
        raw_df.withColumn("payload", F.col("sent").cast("binary"))
    ).collect()
    assert {event.sent: (event.hpid, event.hvec) for event in events} == expected


def test_response_outcome_is_first_failed_check(spark):
    valid_body = make_xml_response()
    expected = {
        (None, None): "no_response",
        (400, valid_body): "http_error",
        (200, valid_body[:-1]): "malformed",
        (200, f"{valid_body}<more/>"): "malformed",
        (200, "<html></html>"): "no_code",
        (200, valid_body.replace("resultCode", "RESULTCODE")): "no_code",
        (200, make_xml_response(code="000")): "api_error",
        (200, valid_body.replace("<body>", "<header/><body>")): "good",
        (399, make_xml_response(code="0000")): "good",
    }
    responses_df = classify_responses(
        spark.createDataFrame(list(expected), "http_status int, body string")
    )
    assert {
        (row.http_status, row.body): row.outcome for row in responses_df.collect()
    } == expected


def test_corrupted_json_parsing_matches_python(spark):
    flat_json = '{"hpid": "A", "hpname": "b\\u00e9", "hvec": 7, "hvoc": null}'
    nested_json = '{"hpid": "A\\n", "x": [1, {"y": "}"}], "hvec": -7}'
    payloads = [
        (text.encode(),)
        for document in (flat_json, nested_json)
        for text in generate_corrupted_variants(document, '",}\t0\\ ')
    ]
    for event in parse_events(
        spark.createDataFrame(payloads, "payload binary")
    ).collect():
        try:
            fields = json.loads(event.payload)
        except ValueError:
            assert not event.readable and event.hpid is event.hvec is None
        else:
            assert (event.hpid, event.hvec) == (fields.get("hpid"), fields.get("hvec"))


def test_corrupted_xml_parsing_matches_python(spark):
    document = make_xml_response(make_xml_item(hpid="A", x=1), make_xml_item(hpid="Z"))
    rows = [(200, body) for body in generate_corrupted_variants(document, "<& x")]
    rows.append((200, document.replace("</item>", "</item></items><items/><items>")))
    responses_df = parse_responses(
        spark.createDataFrame(rows, "http_status int, body string")
    )
    for response in responses_df.collect():
        expected = judged(response.asDict())
        # Python's parser accepts any word as the version, but the XML spec does not.
        if re.match(r'<\?xml version="(?!1\.0")', response.body):
            expected = {"outcome": "malformed", "items": []}
        assert response.outcome == expected["outcome"]
        assert [i.hpid[0] for i in response.items] == [
            item["hpid"] for item in expected["items"]
        ]


def test_unclosed_cdata_sections_do_not_hang_validation(spark):
    body = "<response>" + "<![CDATA[ x" * 100_000 + "<HPID>"
    responses_df = spark.createDataFrame([(200, body)], "http_status int, body string")
    start_time = time.monotonic()
    assert parse_responses(responses_df).first().outcome == "malformed"
    assert time.monotonic() - start_time < 30


def test_error_response_preserves_api_message(spark):
    expected = {
        "<resultMsg> LIMITED &amp; <![CDATA[<more>]]> </resultMsg>": " LIMITED & <more> ",
        "<resultMsg/><resultMsg>second</resultMsg>": "",
        "<resultMsg> </resultMsg>": " ",
        "<RESULTMSG>miscased</RESULTMSG>": "알 수 없음",
        "<resultCode>00</resultCode><resultMsg>OK</resultMsg>": None,
    }
    rows = [
        (header, 200, f"<response><header>{header}</header></response>")
        for header in expected
    ]
    raw_df = spark.createDataFrame(rows, "sent string, http_status int, body string")
    responses_df = classify_responses(raw_df)
    assert {
        response.sent: response.result_msg for response in responses_df.collect()
    } == expected


def test_resolve_topic_parses_kafka_and_folder_uris():
    expected = KafkaTopic("a:9092,b:9092", "beds", {"startingOffsets": "earliest"})
    assert (
        resolve_topic("kafka://a:9092,b:9092/beds?startingOffsets=earliest") == expected
    )
    assert resolve_topic("hdfs:///archive/beds") == FolderTopic("hdfs:///archive/beds")


def spy_on(target_class: type, method_name: str):
    return patch.object(
        target_class,
        method_name,
        autospec=True,
        side_effect=getattr(target_class, method_name),
    )


def test_kafka_stream_maps_connector_rows_to_topic_records(spark):
    kafka_df = spark.sql(
        "VALUES (3, 9L, TIMESTAMP '2026-03-08 02:30:00Z', X'7B7D')"
        " AS t(partition, offset, timestamp, value)"
    )
    connector_patch = patch.object(DataStreamReader, "load", return_value=kafka_df)
    with connector_patch, spy_on(DataStreamReader, "options") as options_spy:
        (record,) = KafkaTopic("a:9092", "beds").stream(spark).collect()
    assert tuple(record) == (3, 9, datetime(2026, 3, 8, 2, 30), b"{}")
    expected_options = {
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "beds",
        "startingOffsets": "latest",
    }
    assert options_spy.call_args_list[0].kwargs.items() >= expected_options.items()


def test_kafka_publish_sets_acks_all_and_returns_row_count(spark):
    records_df = spark.range(4).selectExpr("id AS source_id", "X'7B7D' AS payload")
    original_format = DataFrameWriter.format
    connector_patch = patch.object(
        DataFrameWriter, "format", lambda self, _: original_format(self, "noop")
    )
    with connector_patch, spy_on(DataFrameWriter, "options") as options_spy:
        assert KafkaTopic("a:9092", "beds", {"kafka.retries": "9"}).publish(
            records_df
        ) == {"rows": 4}
    expected_options = {"topic": "beds", "kafka.acks": "all", "kafka.retries": "9"}
    assert options_spy.call_args_list[0].kwargs.items() >= expected_options.items()
