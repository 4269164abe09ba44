"""Tests that free-form timestamps are parsed if and only if they are unambiguous."""

import json
from datetime import UTC, datetime, timedelta, timezone
from random import Random

from pyspark.sql.functions import col

from tests.support import (
    LARGE_SCALE_CONF,
    at,
    collect_dicts,
    evaluate,
    read_table,
    settings,
    stored,
    values,
)
from tidelog.functions.timestamps import parse_with_formats, format_timestamp
from tidelog.plans.capture import (
    capture_changes,
    normalize_timestamps,
    recover_update_times,
)
from tidelog.streaming.delivery import Follow
from tidelog.streaming.intake import stream_capture

DATE_FORMATS = [
    "%Y/%m/%d",
    "%d.%m.%Y",
    "%d-%b-%y",
    "%A, %B %d, %Y",
    "%a %d %b %Y",
    "%Y %B %d",
    "%d/%m/%y",
]
TIME_FORMATS = [
    "%H:%M",
    "%H:%M:%S.%f",
    "%I:%M %p",
    "%I%p",
    "%H:%M:%S %z",
    "%I:%M:%S %p GMT%z",
]

VALID_TIMESTAMPS = {
    "March 4th, 2025 at 9:05 p.m.": "2025-03-04 21:05",
    "the 1st of Sept 2025": "2025-09-01",
    "Tue Mar  4 09:05:00 EST 2025": "2025-03-04 14:05",
    "Tue Mar 4 09:05:00 2025 +0100": "2025-03-04 08:05",
    "Tue Mar 04 2025 09:05:00 GMT+0530 (India Standard Time)": "2025-03-04 03:35",
    "04/Mar/2025:09:05:00 -0030": "2025-03-04 09:35",
    "20250304T090500Z": "2025-03-04 09:05",
    "202503040905": "2025-03-04 09:05",
    " 20250304\n": "2025-03-04",
    "2025-3-4T9:05+2": "2025-03-04 07:05",
    "2025-03-04 09:05:00,1234569 CET": "2025-03-04 08:05:00.123456",
    "04MAR69 12 am": "1969-03-04",
    "02/29/2024 12:30 PM": "2024-02-29 12:30",
}
INVALID_TIMESTAMPS = [
    *[
        None,
        "",
        "soon",
        "March 2025",
        "09:05",
        "4 March",
        "31.02.2025",
        "13/13/2025",
        "4 Ma 2025",
    ],
    *[
        "4 Marx 2025",
        "2025-03-04 24:00",
        "2025-03-04 09:60",
        "2025-03-04 13 pm",
        "1736253104",
    ],
    *[
        "2025-03-04 09:05 IST",
        "2025-03-04 09:05 +25:00",
        "2025-03-04 +02:00",
        "2025-03-04 -05:00",
    ],
    *[
        "2025-03-04 09:05 10:05",
        "1 2 3 2025",
        "4|3|2025",
        "4.3.025",
        "٤.٣.٢٠٢٥",
        "9:05 " * 50_000,
    ],
]


def polls(*timestamps, **columns):
    records = [json.dumps({"id": str(ts), "last_update": ts}) for ts in timestamps]
    return [{"record": record} | columns for record in records]


def test_date_and_time_format_combinations_match_strptime(spark):
    rng, texts, expected = Random(1), [], []
    for _ in range(2_000):
        tz = timezone(timedelta(minutes=15 * rng.randint(-48, 56)))
        pattern = " ".join(
            rng.sample([rng.choice(DATE_FORMATS), rng.choice(TIME_FORMATS)], 2)
        )
        texts.append(datetime.fromtimestamp(rng.uniform(0, 3e9), tz).strftime(pattern))
        parsed = datetime.strptime(texts[-1], pattern)
        expected.append(parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC))
    with settings(spark, LARGE_SCALE_CONF):
        actual = evaluate(
            spark, parse_with_formats(col("text"), ["day_first"]), text=texts
        )
    assert dict(zip(texts, actual)) == dict(zip(texts, expected))


def test_parses_common_formats_and_rejects_incomplete_or_invalid_timestamps(spark):
    texts = [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]
    expected = dict.fromkeys(INVALID_TIMESTAMPS)
    expected |= {
        text: datetime.fromisoformat(ts).replace(tzinfo=UTC)
        for text, ts in VALID_TIMESTAMPS.items()
    }
    parsed = parse_with_formats(col("text"), ["day_first"])
    assert dict(zip(texts, evaluate(spark, parsed, text=texts))) == expected

    round_tripped = parse_with_formats(
        format_timestamp(parsed, "month_first"), ["month_first"]
    )
    assert dict(zip(texts, evaluate(spark, round_tripped, text=texts))) == expected


def test_stream_parses_free_form_dates_with_configured_date_order(
    spark, tables, store_dir
):
    input_dir = tables(polled_rows=polls("3/4/25 12:05 am", "28/2/25", "soon"))
    stream_capture(
        spark, input_dir, store_dir, delivery=Follow(), formats=["month_first"]
    )
    logged = values(stored(spark, store_dir, "revstore"), "last_update")
    assert logged == [(at(0) - timedelta(days=4),), (at(5),)]


def test_infers_date_order_per_tenant_from_unambiguous_dates(spark, tables):
    late_february = ("free_form", datetime(2025, 2, 25, tzinfo=UTC))
    cases = [
        ("paris", "25/02/2025", late_february),
        ("paris", "02/03/2025", ("day_first", datetime(2025, 3, 2, tzinfo=UTC))),
        ("paris", "03/04/2025", ("future", None)),
        ("boston", "02/25/2025", late_february),
        ("boston", "02/03/2025", ("month_first", datetime(2025, 2, 3, tzinfo=UTC))),
        ("mixed", "25/02/2025", late_february),
        ("mixed", "02/25/2025", late_february),
        ("mixed", "02/03/2025", ("ambiguous", None)),
        ("silent", "25 February 2025", late_february),
        ("silent", "02/03/2025", ("ambiguous", None)),
        ("silent", "03/03/2025", ("free_form", datetime(2025, 3, 3, tzinfo=UTC))),
        ("main", "2030-01-01", ("standard", datetime(2030, 1, 1, tzinfo=UTC))),
        ("main", "1741046400.5", ("epoch", at(0.5 / 60))),
        ("main", 1741046400500, ("epoch", at(0.5 / 60))),
        ("main", 1741046400500000999, ("epoch", at(0.5 / 60))),
        ("main", "9741046400", ("future", None)),
        *[
            ("main", invalid, ("unreadable", None))
            for invalid in (None, {}, "soon", "1 Jan 0000")
        ],
    ]
    rows = [row for tenant, ts, _ in cases for row in polls(ts, dbname=tenant)]
    with settings(spark, LARGE_SCALE_CONF):
        recovered_df = recover_update_times(spark, tables(polled_rows=rows))
        actual = [
            row[1:]
            for row in values(recovered_df, "arrival_no", "reading", "last_update")
        ]
    assert actual == [expected for *_, expected in cases]
    assert recover_update_times(spark, tables()).isEmpty()


def test_lenient_capture_logs_recovered_rows_once_and_unquarantines_them(
    spark, tables, store_dir
):
    registered_polls = polls("2025-03-04", 1741046700000, "4 March 2025 00:10", "soon")
    input_dir = tables(
        polled_rows=registered_polls + polls(1741046700000, dbname="unregistered")
    )
    assert values(capture_changes(spark, input_dir, store_dir), "seq") == [(1,)]
    recovered_df = capture_changes(spark, input_dir, store_dir, lenient=True)
    assert values(recovered_df, "seq", "last_update") == [(2, at(5)), (3, at(10))]
    assert capture_changes(spark, input_dir, store_dir, lenient=True).isEmpty()
    assert values(stored(spark, store_dir, "rejected_polls"), "arrival_no") == [
        (4,),
        (5,),
    ]


def test_recovery_preserves_standard_timestamps_and_parses_all_epochs(
    spark, sample_dir
):
    def parse_epoch(record):
        try:
            digits = str(json.loads(record)["last_update"])
            elapsed = timedelta(
                milliseconds=int(digits) * {10: 1_000, 13: 1}[len(digits)]
            )
        except (KeyError, TypeError, ValueError):
            return None
        return datetime(1970, 1, 1, tzinfo=UTC) + elapsed

    standard = dict(
        values(normalize_timestamps(spark, sample_dir), "arrival_no", "last_update")
    )
    polled = {
        row["arrival_no"]: row["record"]
        for row in read_table(sample_dir, "polled_rows")
    }
    expected = {
        arrival_no: standard[arrival_no] or parse_epoch(record)
        for arrival_no, record in polled.items()
    }
    actual = collect_dicts(recover_update_times(spark, sample_dir))
    assert (
        {row["arrival_no"]: row["last_update"] for row in actual}
        == expected
        != standard
    )
    assert len(actual) == len(polled)
