"""Shared DuckDB SQL fragments for the queries that accompany the plans."""

_NUMBER_PATTERN = r" *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity) *"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ZONE_PATTERN = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"

KNOWN_LOCATION = "location_id <> '0'"
KNOWN_USER_AND_LOCATION = f"user_id IS NOT NULL AND {KNOWN_LOCATION}"
VALID_POSITION = (
    "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 "
    "AND (latitude <> 0 OR longitude <> 0)"
)
TEN_SECONDS = "INTERVAL 10 SECOND"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def time_bucket(timestamp: str) -> str:
    return f"time_bucket({TEN_SECONDS}, {timestamp})"


def parse_integer(text: str, padded: bool = False) -> str:
    pattern = r" *[+-]?\d+ *" if padded else r"[+-]?\d+"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS INTEGER) END"


def number(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}') THEN try_cast({text} AS DOUBLE) END"


def send_time(text: str) -> str:
    pattern = rf"{_DATE_PATTERN} {_TIME_PATTERN}(\.\d{{1,6}})?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMP) END"


def parse_device_time(text: str, require_millis: bool = True) -> str:
    pattern = rf"{_DATE_PATTERN}T{_TIME_PATTERN}(\.\d{{3}}){'' if require_millis else '?'}{_ZONE_PATTERN}"
    utc_timestamp = to_utc(f"try_cast({text} AS TIMESTAMPTZ)")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {utc_timestamp} END"


def distance_m(lat: str, lon: str, to_lat: str, to_lon: str) -> str:
    return f"""2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians({to_lat} - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({to_lat})) * pow(sin(radians({to_lon} - {lon}) / 2), 2)
    )))"""


def messages(table: str) -> str:
    """Build a subquery that decodes a topic's payloads into `message` and the field list `f`."""
    return f"""(
        SELECT partition_no, msg_offset, {to_utc("arrived_at")} AS arrived_at, payload,
               try(decode(payload)) AS message, string_split(message, ',') AS f
        FROM {table}
    )"""


CHECKINS = f"""(
    SELECT * REPLACE ({to_utc("check_in_time")} AS check_in_time, {to_utc("time_stamp")} AS time_stamp,
                      {to_utc("arrived_at")} AS arrived_at)
    FROM checkins
)"""

BY_ARRIVAL = f"""(
    SELECT *, {time_bucket("arrived_at")} AS window_start, window_start + {TEN_SECONDS} AS window_end
    FROM {CHECKINS} WHERE location_id IS NOT NULL
)"""

BY_SEND_TIME = f"""(
    SELECT *, {time_bucket("time_stamp")} AS window_start, window_start + {TEN_SECONDS} AS window_end
    FROM {CHECKINS} WHERE {KNOWN_USER_AND_LOCATION} AND time_stamp IS NOT NULL
)"""

BY_VISIT_DATE = f"""(
    SELECT *, check_in_time::DATE AS visit_date
    FROM {CHECKINS} WHERE {KNOWN_USER_AND_LOCATION} AND check_in_time IS NOT NULL
)"""

VALIDATED_PLAIN = f"""(
    SELECT *, {parse_integer("f[1]")} AS user_id, f[2] AS check_in_time, {number("f[3]")} AS latitude,
           {number("f[4]")} AS longitude, f[5] AS location_id, {parse_integer("f[6]")} AS time_spent,
           CASE WHEN message IS NULL THEN 'undecodable'
                WHEN len(f) < 6 THEN 'too_few_fields'
                WHEN f[1] = 'user' THEN 'header'
                WHEN user_id IS NULL THEN 'bad_user'
                WHEN latitude IS NULL OR longitude IS NULL THEN 'bad_coordinates'
                WHEN time_spent IS NULL THEN 'bad_time_spent' END AS reason
    FROM {messages("plain_messages")}
)"""

FILE_RECORDS = """(
    SELECT *,
           [CASE WHEN starts_with(raw, '"')
                 THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
                      || regexp_replace(raw, '^"(?:[^"]|"")*"?', '')
                 ELSE raw END
            FOR raw IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
           ] AS f,
           array_to_string(f, ',') AS message
    FROM checkin_file_lines
)"""
