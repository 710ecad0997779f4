"""Small edge-case tables. All data, including the corrupt text, is synthetic.

The data is skewed: one user, one location and one window each hold about a third of the rows, and
one check-in is duplicated hundreds of times. Timestamps fall on window boundaries, and coordinates
on poles and the date line.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from math import nan
from random import Random

from tests.support import at, message

LOCATIONS = [
    *[
        "",
        "0",
        "00",
        " 0",
        "a",
        "A",
        "a ",
        "a-",
        "a-1",
        "caf\u00e9",
        "cafe\u0301",
        "\uff5e",
    ],
    *[
        "\U0001f3d5",
        "hall=3 east",
        "a,b",
        'the "nook"',
        "o'pier\\",
        "tab\there",
        "x" * 1200,
    ],
]
USERS = [-5, -1, 0, 1, 2, 3, 5, 9, 10, 11, 2**31 - 1]
DWELL_TIMES = [-35, -4, 0, 1, 2, 9, 10, 60, 100, 120, 1440, 1441, 2**31 - 1]
POSITIONS = [
    (48.2, 16.37),
    (-0.004, 0.003),
    (-17.1, 179.9995),
    (-17.1, -179.9995),
    (89.9995, 40.0),
]
EDGE_CASE_POSITIONS = [
    (0.0, 0.0),
    (None, 3.0),
    (3.0, None),
    (nan, 1.0),
    (91.0, 0.0),
    (5.0, 999.0),
]
EDGE_CASE_TIMES = [None, datetime(1970, 1, 1), datetime(1969, 12, 31, 23, 59, 59, 5)]

INTEGER_TEXTS = [
    *["", " 7", "7 ", "+7", "-7", "007", "7.0"],
    *["2147483648", "-2147483648", "n/a", "\u0667"],
]
NUMBER_TEXTS = [
    *[
        "",
        " 1.5 ",
        "1.",
        ".5",
        ".",
        "-4.2e-4",
        "1E7",
        "1e",
        "NaN",
        "nan",
        "-Infinity",
        "inf",
    ],
    *["1d", "0x1p3", "1.5N", "\t1", "1e999", "1_0"],
]
DEVICE_TIME_TEXTS = [
    *[
        "2024-01-05T10:00:00Z",
        "2024-01-05T10:00:00.250+05:30",
        "2024-01-05T23:59:59-08:00",
        "",
    ],
    *[
        "2023-02-29T10:00:00.000Z",
        "2024-01-05T24:00:00.000Z",
        "2024-01-05T10:00:00.25Z",
    ],
    *[
        "2024-01-05 10:00:00.000Z",
        "2024-01-05T10:00:00.000",
        "2024-01-05T10:00:00.000+25:00",
    ],
]
SEND_TIME_TEXTS = [
    *[
        "2024-03-01 00:00:10",
        "2024-02-29 23:59:59.9",
        "2024-03-10 02:30:00",
        "",
        "mobile",
    ],
    *[
        "2024-02-30 00:00:00",
        "2024-03-01 00:00:60",
        "2024-03-01T00:00:00",
        "2024-03-01",
    ],
    *["2024-03-01 00:00:00.1234567", " 2024-03-01 00:00:00"],
]
HEADER = "user,check_in_time,latitude,longitude,location_id,time_spent"


def generate_edge_case_tables() -> dict[str, list[dict]]:
    rng = Random(20240301)
    write_times = [at(seconds) for seconds in (-1000, 100, 110, 120, 130, 5000)]
    return {
        "checkins": _generate_checkins(rng),
        "plain_messages": _messages(rng, stamped=False),
        "stamped_messages": _messages(rng, stamped=True),
        "checkin_file_lines": _generate_file_lines(rng),
        "stored_min_max": [
            {
                "location_id": location,
                "max_time_spent": rng.choice([None, 5000]),
                "min_time_spent": -99,
                "written_at": rng.choice(write_times),
            }
            for location in [*LOCATIONS[::2], "only stored"]
        ],
        "stored_user_counts": [
            {
                "user_location": key,
                "counts": rng.choice([None, 77]),
                "written_at": rng.choice(write_times),
            }
            for key in sorted(
                {f"{loc}-{user}" for loc in LOCATIONS for user in USERS[::2]}
            )
        ],
    }


def _maybe_edge_case(rng: Random, default, edge_cases: list, probability: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_checkins(rng: Random) -> list[dict]:
    rows = []
    for checkin_id in range(1500):
        sent_seconds = _maybe_edge_case(
            rng, rng.uniform(-120, 120), [30.0, 33.3, 39.999999], 0.33
        )
        sent_seconds = _maybe_edge_case(rng, sent_seconds, [-10.0, 0.0, 10.0, 119.0])
        lag = _maybe_edge_case(rng, rng.random(), [-2, 10, 20, 45, 400], 0.2)
        check_in_time = datetime(2024, 2, 12) + timedelta(hours=rng.randint(-450, 170))
        check_in_time += _maybe_edge_case(
            rng, timedelta(), [timedelta(microseconds=1), timedelta(minutes=9)], 0.3
        )
        centre = rng.choice(POSITIONS)
        jitter = rng.choice([0, 0.0004, 0.02])
        position = [round(coord + rng.uniform(-jitter, jitter), 7) for coord in centre]
        latitude, longitude = _maybe_edge_case(rng, position, EDGE_CASE_POSITIONS)
        locations = [
            *LOCATIONS,
            None,
            "0",
            f"rare {checkin_id % 90}",
            f"rare {checkin_id % 70}",
        ]
        rows.append(
            {
                "checkin_id": checkin_id,
                "user_id": _maybe_edge_case(rng, 7, [*USERS, 2**40, None], 0.67),
                "check_in_time": _maybe_edge_case(rng, check_in_time, EDGE_CASE_TIMES),
                "latitude": latitude,
                "longitude": longitude,
                "location_id": _maybe_edge_case(rng, "hub", locations, 0.67),
                "time_spent": _maybe_edge_case(rng, rng.choice(DWELL_TIMES), [None]),
                "time_stamp": _maybe_edge_case(rng, at(sent_seconds), [None], 0.05),
                "arrived_at": at(sent_seconds + lag),
            }
        )
    corrections = [
        dict(
            row,
            checkin_id=5000 + n,
            time_spent=rng.choice([None, 33]),
            time_stamp=timestamp,
        )
        for n, row in enumerate(rng.choices(rows[:60], k=120))
        for timestamp in [rng.choice([None, row["time_stamp"], at(-5)])]
    ]
    duplicate = {
        **rows[0],
        "checkin_id": 9000,
        "user_id": 3,
        "location_id": "a",
        "time_spent": 60,
    }
    duplicate |= {
        "check_in_time": datetime(2024, 2, 5),
        "latitude": 48.2,
        "longitude": 16.37,
    }
    rows += corrections + rng.sample(rows, 60) + [duplicate] * 500
    rng.shuffle(rows)
    return rows


def _generate_fields(rng: Random) -> list[str]:
    return [
        _maybe_edge_case(
            rng, str(rng.choice(USERS)), [*INTEGER_TEXTS, "user", "User"], 0.15
        ),
        _maybe_edge_case(rng, "2024-01-05T10:00:00.000Z", DEVICE_TIME_TEXTS, 0.4),
        _maybe_edge_case(rng, f"{rng.uniform(-90, 90):.6f}", NUMBER_TEXTS, 0.15),
        _maybe_edge_case(rng, f"{rng.uniform(-1, 1) ** 9:.6f}", NUMBER_TEXTS, 0.15),
        _maybe_edge_case(rng, "hub", LOCATIONS, 0.67),
        _maybe_edge_case(
            rng, str(rng.choice(DWELL_TIMES)), [*INTEGER_TEXTS, "1e2"], 0.15
        ),
    ]


def _vary_field_count(rng: Random, fields: list[str]) -> list[str]:
    return _maybe_edge_case(
        rng, fields, [fields[:n] for n in (1, 4, 5, 6)] + [[*fields, "", "x"]]
    )


def _messages(rng: Random, stamped: bool) -> list[dict]:
    offsets = {0: 0, 1: 61, 7: 2**32 - 70}
    rows = []
    for _ in range(900):
        seconds = round(rng.uniform(-70, 70), 1)
        fields = _generate_fields(rng)
        if stamped:
            fields.append(
                _maybe_edge_case(
                    rng, str(at(seconds - rng.random())), SEND_TIME_TEXTS, 0.2
                )
            )
        payload = ",".join(_vary_field_count(rng, fields)).encode()
        duplicate_payload = rng.choice(rows)["payload"] if rows else None
        corrupt_payloads = [payload + b"\xff", payload + b"\n", b"\xed\xa0\x80"]
        edge_cases = [None, b"", HEADER.encode(), *corrupt_payloads, duplicate_payload]
        partition = rng.choice([0, 0, 1, 7])
        offsets[partition] += _maybe_edge_case(rng, 1, [2, 3, 64, 65, 200], 0.05)
        position = {"partition_no": partition, "msg_offset": offsets[partition]}
        rows.append(
            message(_maybe_edge_case(rng, payload, edge_cases), seconds, **position)
        )
    return [*rows, message("1,t,1,1,clean,1", partition_no=9, msg_offset=5)]


def _generate_file_lines(rng: Random) -> list[dict]:
    def generate_line(quoting: int) -> str:
        buffer = io.StringIO()
        writer = csv.writer(buffer, quoting=quoting, lineterminator="")
        writer.writerow(_vary_field_count(rng, _generate_fields(rng)))
        quoting_cases = [
            '"user",x',
            '"us"er',
            '1,t,1,1,"open,5',
            '1,t,1,1,a"b,5',
            '""',
            '"',
        ]
        edge_cases = ["", HEADER, *quoting_cases, ",,,,,"]
        return _maybe_edge_case(rng, buffer.getvalue(), edge_cases)

    files = {
        "large.csv": [HEADER, *(generate_line(csv.QUOTE_MINIMAL) for _ in range(500))],
        "quoted file.csv": [generate_line(csv.QUOTE_ALL) for _ in range(200)],
        "only-header.csv": [HEADER],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
