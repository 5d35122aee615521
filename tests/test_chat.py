"""Topic decoding, intents, replies and request/response matching on built rows."""

import datetime as dt

from tidewater.plans import apps, profiles, tickets

T = dt.datetime(2025, 11, 3, 10, 0, tzinfo=dt.timezone.utc)
SCHEMA = "topic string, partition int, offset long, key string, value string, timestamp timestamp"


def rec(topic, offset, value, key=None, seconds=0, partition=0):
    return (topic, partition, offset, key, value, T + dt.timedelta(seconds=seconds))


def test_word_count_and_sum_odd(spark):
    rows = [rec("text_lines", 0, '{"value": "Don\'t  stop, café STOP"}'), rec("text_lines", 1, "bare text"),
            rec("numbers", 0, "-3", key="all"), rec("numbers", 1, "2", key="all"), rec("numbers", 2, "5", key="all"),
            rec("numbers", 3, " 7", key="all"), rec("numbers", 4, "1.5", key="all"), rec("numbers", 5, "9")]
    df = spark.createDataFrame(rows, SCHEMA)
    words = {r.word: r["count"] for r in apps.word_count(df).collect()}
    assert words == {"dont": 1, "stop": 2, "caf": 1}
    sums = {r.key: r["sum"] for r in apps.sum_odd(df).collect()}
    assert sums == {"all": 2, None: 9}


def test_profiles_changelog_and_tickets(spark):
    rows = [rec("user_profiles", 0, '{"region": "NA"}', key="u1"),
            rec("user_profiles", 1, '{"region": "EMEA"}', key="u1", seconds=5),
            rec("user_profiles", 2, None, key="u2"),
            rec("user_profiles", 3, '{"user_id": "u3"}', key="u3"),
            rec("user_profiles", 4, "not json", key="u3", seconds=9),
            rec("support_tickets", 0, '{"ticket_id": "t1", "customer_id": "c", "priority": "HIGH", '
                                      '"created_timestamp": "2025-11-03T10:00:00.500Z"}'),
            rec("support_tickets", 1, '{"ticket_id": 5, "priority": "High "', seconds=1)]
    df = spark.createDataFrame(rows, SCHEMA)
    cur = {r.user_id: r.region for r in profiles.profile_changelog_table(df).collect()}
    assert cur == {"u1": "EMEA", "u3": None}
    t = tickets.decode_support_tickets(df).collect()
    assert len(t) == 1 and t[0].ticket_id == "t1" and t[0].created_timestamp is not None
    assert tickets.ticket_quarantine(df).count() == 1
