from datetime import UTC, datetime

import pytest

from tests.support import at, evaluate, settings, values
from tidelog.functions import json_values
from tidelog.functions.timestamps import json_to_timestamp, to_utc_date
from tidelog.plans.capture import capture_changes, normalize_timestamps

VALID_TIMESTAMPS = {
    "1468000000": "2016-07-08 17:46:40",
    "1468000000.1234569": "2016-07-08 17:46:40.123456",
    "1468000000." + "9" * 40: "2016-07-08 17:46:40.999999",
    "1.468e9": "2016-07-08 17:46:40",
    "0": "1970-01-01",
    "1e-30": "1970-01-01",
    "0.00002": "1970-01-01 00:00:00.000020",
    "-1.5": "1969-12-31 23:59:58.5",
    "253402300799": "9999-12-31 23:59:59",
    '"2025-03-04"': "2025-03-04",
    '"0001-01-01"': "0001-01-01",
    '"1582-10-10"': "1582-10-10",
    '"2024-02-29 09:05:00"': "2024-02-29 09:05:00",
    '"2025-03-09T02:30:00"': "2025-03-09 02:30:00",
    '"2025-03-04T09:05:00.1234569999Z"': "2025-03-04 09:05:00.123456",
    '"2016-07-08T19:46:40+02:00"': "2016-07-08 17:46:40",
    '"2025-03-04T09:05:00.5-00:30"': "2025-03-04 09:35:00.5",
    '"2025-03-04T23:59:00+23:59"': "2025-03-04",
    '"Sun, 04 Mar 2025 09:05:00 GMT"': "2025-03-04 09:05:00",
    '"Mar 4 2025"': "2025-03-04",
    '"Dec 31 2025 23:59:59"': "2025-12-31 23:59:59",
}
INVALID_TIMESTAMPS = [
    *[
        "1741522060000",
        "253402300800",
        "1e400",
        '"1741522060"',
        "null",
        "true",
        "[0]",
        '""',
    ],
    *[
        '"2025-02-30"',
        '"2025-3-4"',
        '"2025-03-04T09:05"',
        '"2025-03-04T24:00:00"',
        '"2025-03"',
    ],
    *[
        '"2025-03-04T09:05:60"',
        '" 2025-03-04"',
        '"2025-03-04\\n"',
        '"0000-12-31"',
        '"today"',
    ],
    *['"0001-01-01T00:00:00+01:00"', '"Feb 30 2025"', '"mar 4 2025"', '"March 4 2025"'],
    '"Tue, 04 Mar 2025 09:05:00 CET"',
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_parsing_is_independent_of_session_time_zone(spark, zone):
    timestamp_col = json_to_timestamp(json_values.parse("text"))
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = evaluate(
            spark, timestamp_col, text=[*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]
        )
        dates = evaluate(spark, to_utc_date(timestamp_col), text=list(VALID_TIMESTAMPS))

    expected = [
        datetime.fromisoformat(text).replace(tzinfo=UTC)
        for text in VALID_TIMESTAMPS.values()
    ]
    assert actual == expected + [None] * len(INVALID_TIMESTAMPS)
    assert dates == [ts.date() for ts in expected]


def test_custom_formats_extend_builtin_formats_without_overriding_them(spark, tables):
    expected = {
        "04.03.2025 00:05:00.25": at(5 + 0.25 / 60),
        "04.03.2025 02:05:00.0 +02:00": at(5),
        "03/04/25": at(0),
        "2025-03-04": at(0),
        "31.02.2025 00:05:00.0": None,
        "04.03.2025 00:05:00.0 and more": None,
        "2025-3-4": None,
        "": None,
    }
    polls = [
        {"record": f'{{"id":"{text}","last_update":"{text}"}}'} for text in expected
    ]
    input_dir = tables(polled_rows=polls)
    formats = ["dd.MM.yyyy HH:mm:ss.SSSSSS[ XXX]", "MM/dd/yy", "yyyy-dd-MM"]
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        parsed = values(
            normalize_timestamps(spark, input_dir, formats), "arrival_no", "last_update"
        )
        captured = values(
            capture_changes(spark, input_dir, formats=formats), "id", "last_update"
        )
    assert [ts for _, ts in parsed] == list(expected.values())
    assert dict(captured) == {text: ts for text, ts in expected.items() if ts}
    assert values(
        normalize_timestamps(spark, input_dir).filter("readable"), "arrival_no"
    ) == [(4,)]
