import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidings.plans import feed as P
from tidings.sources import feed as S
from tidings.sources.tables import read_table

from .oracle import assert_same_rows

CASES = [
    (P.extract_feed_fields, P.EXTRACT_FEED_FIELDS_SQL),
    (P.feed_health_report, P.FEED_HEALTH_REPORT_SQL),
    (P.quarantined_feed_records, P.QUARANTINE_BAD_FEED_RECORDS_SQL),
    (P.feed_long_form_lines, P.EXPLODE_FEED_LINES_SQL),
    (lambda s, d: P.accepted_feed_lines(read_table(s, d, "feed_messages")), P.RELAY_FEED_TO_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=["fields", "health", "quarantine", "lines", "relay"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_equivalent_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, data_dir), data_dir, sql) > 0


def _strict(text):
    def no_constants(name):
        raise ValueError(name)

    try:
        v = json.loads(text, parse_constant=no_constants)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def _reason(text):
    v = _strict(text)
    if v is None:
        return "bad_json"
    i = v.get("id")
    if not isinstance(i, int) or isinstance(i, bool):
        return "no_id"
    if not isinstance(v.get("id_str"), str):
        return "no_id_str"
    ext = v.get("extended_tweet")
    if not (isinstance(ext, dict) and isinstance(ext.get("full_text"), str)):
        return "no_full_text"
    return None


# Made-up payloads for the test, including malformed ones.
ODD_PAYLOADS = [
    '{"id": 7, "id_str": "7", "extended_tweet": {"full_text": "Great day,\\nfriends"}}',
    '{"id": 8, "id_str": "8", "text": "short"}',
    '{"id": 9, "id_str": "9", "extended_tweet": {}}',
    '{"id": 10, "extended_tweet": {"full_text": "x"}}',
    '{bad',
    "",
    '{"id": "11", "id_str": "11", "extended_tweet": {"full_text": "x"}}',
    '{"id": 12, "id_str": 12, "extended_tweet": {"full_text": "x"}}',
    '{"id": 13, "id_str": "13", "extended_tweet": {"full_text": null}}',
    '{"id": 99999999999999999999, "id_str": "x", "extended_tweet": {"full_text": "x"}}',
    '{"id": 1.5, "id_str": "x", "extended_tweet": {"full_text": "x"}}',
    '[1, 2]',
    '{"delete": {"status": {"id": 1}}}',
    '{"id": 14, "id_str": "14", "extended_tweet": {"full_text": "caf\\u00e9 \\r ok"}}',
    ' \n{"id_str": "15", "id": 15, "extended_tweet": {"full_text": ""}} ',
    "{'id': 16}",
    '{"id": 17} trailing',
    '{"id": 18, "id_str": "18", "extended_tweet": {"full_text": "a"}} {"id": 19}',
    '{"id": 20, "id_str": "20", "extended_tweet": {"full_text": "a"}}}',
    '{"id": 21, "id_str": "21", "extended_tweet": {"full_text": "a"}} junk }',
    '{"id": "x", "id": 22, "id_str": "22", "extended_tweet": {"full_text": "a"}}',
    '{"id": 1.0, "id_str": "x", "extended_tweet": {"full_text": "x"}}',
    '{"id": 1e2, "id_str": "x", "extended_tweet": {"full_text": "x"}}',
]


def test_reasons_match_strict_python_parser(spark, sf001):
    msgs = spark.createDataFrame([(p,) for p in ODD_PAYLOADS], "payload string")
    got = [r.reason for r in S.relay_verdict(msgs, keep=()).collect()]
    assert got == [_reason(p) for p in ODD_PAYLOADS]
    table = read_table(spark, sf001, "feed_messages")
    got = Counter(r.reason for r in S.relay_verdict(table).collect())
    want = Counter(_reason(r.payload) for r in table.collect())
    assert got == want


def test_frame_example(spark):
    msgs = spark.createDataFrame(
        [(None, ODD_PAYLOADS[0]), (None, ODD_PAYLOADS[13])], "received_at timestamp, payload string"
    )
    got = [r.value for r in P.accepted_feed_lines(msgs).collect()]
    assert got == ["7,7Great day, friends t_end ", "14,14café \r ok t_end "]


def test_quarantine_and_accepted_partition_input(spark, odd):
    table = read_table(spark, odd, "feed_messages")
    v = S.relay_verdict(table)
    assert v.count() == table.count()
    assert v.where(F.col("reason").isNull()).count() + P.quarantined_feed_records(spark, odd).count() == table.count()


def test_silences_run_over_hours_and_days(spark):
    import datetime as dt

    at = lambda text: dt.datetime.fromisoformat(text)
    # Made-up arrivals: a repeat, a silence past midnight, equal silences, and a last message.
    times = ["2026-03-01T10:00:00", "2026-03-01T10:00:00", "2026-03-01T10:00:01.5", "2026-03-03T09:00:00", "2026-03-03T09:30:00", "2026-03-03T10:00:00", "2026-03-04T00:00:00"]
    df = spark.createDataFrame([(at(t), "{cut") for t in times], "received_at timestamp, payload string")
    found = {str(r.day): (r.messages, r.rejected, r.longest_silence, r.silence_start) for r in P.feed_health(df).collect()}
    assert found == {
        "2026-03-01": (3, 3, 169_198.5, at("2026-03-01T10:00:01.5")),
        "2026-03-03": (3, 3, 50_400.0, at("2026-03-03T10:00:00")),
        "2026-03-04": (1, 1, None, None),
    }
