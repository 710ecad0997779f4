"""Test strict and lenient parsing. The malformed messages are synthetic test data."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from footfall.operators import parsing
from tests.support import assert_rows_equal, at, make_df, message, collect_sorted_tuples

EXPECTED_REJECT_REASONS = {
    "7,any time,1.5, -2e1 ,0,+9,more,fields": None,
    "7,,NaN,Infinity,,-1": None,
    None: "undecodable",
    b"7,t,1,1,\xff,9": "undecodable",
    "": "too_few_fields",
    "user,t,1,1,here": "too_few_fields",
    "user,check_in_time,latitude,longitude,location_id,time_spent": "header",
    "User,t,x,1,here,x": "bad_user",
    " 7,t,1,1,here,9": "bad_user",
    "7,t,1,,here,x": "bad_coordinates",
    "7,t,1,1,here,": "bad_time_spent",
    "7,t,1,1,here,annex,9": "bad_time_spent",
}


def topic(spark, payloads):
    return make_df(spark, "plain_messages", map(message, payloads))


def test_each_message_is_accepted_or_rejected_with_first_validation_error(spark):
    raw_df = topic(spark, EXPECTED_REJECT_REASONS)
    rejected = dict(
        collect_sorted_tuples(
            parsing.get_rejected_plain(raw_df), "msg_offset", "reason"
        )
    )
    accepted = {
        offset: None
        for (offset,) in collect_sorted_tuples(
            parsing.parse_plain(raw_df), "msg_offset"
        )
    }
    assert not rejected.keys() & accepted.keys()
    assert rejected | accepted == dict(enumerate(EXPECTED_REJECT_REASONS.values()))


def test_rejected_messages_preserve_raw_payload(spark):
    rejected_df = parsing.get_rejected_plain(topic(spark, [b"1,\xff"]))
    assert collect_sorted_tuples(rejected_df, "payload", "message") == [
        (b"1,\xff", None)
    ]


def test_strict_mode_raises_with_message_offset_even_if_no_field_is_read(spark):
    valid = "7,t,1,1,here,9"
    malformed = "7,t,1,1,here,nine"
    assert (
        parsing.parse_plain(topic(spark, [valid]), stop_on_malformed=True).count() == 1
    )
    with pytest.raises(PySparkException, match="partition 0, offset 1: bad_time_spent"):
        parsing.parse_plain(
            topic(spark, [valid, malformed]), stop_on_malformed=True
        ).count()


def test_lenient_parsing_drops_only_headers_and_unknown_locations(spark):
    payloads = [
        "guest,2024-01-05T10:00:00.000Z,1.5,x,here, 9.5 ,2024-03-01 00:00:01,extra",
        ",2024-01-05T10:00:00Z,,,",
        "user,t,1,1,here,9,2024-03-01 00:00:01",
        "7,t,1,1,0,9,2024-03-01 00:00:01",
        "7,t,1,1",
        None,
    ]
    assert_rows_equal(
        parsing.parse_stamped(topic(spark, payloads)).select(*parsing.STAMPED_FIELDS),
        [
            ("guest", datetime(2024, 1, 5, 10), 1.5, None, "here", 9.5, at(1)),
            ("", None, None, None, "", None, None),
        ],
    )
