import datetime as dt

from riskloom.operators.sections import acceptance_history, section_acceptance

SCHEMA = (
    "response_id long, ticker string, year int, cik string, document_url string, item string, "
    "status_code int, fetched_at timestamp, body string"
)


def test_acceptance_history_by_hand(spark):
    # made-up extraction responses: a retry, a blank body, a tie on fetch time,
    # a failure after acceptance and a document that never succeeded
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, " aa ", 2020, "1", "u1", "1A", 429, t, '{"error": "rate"}'),
        (2, "AA", 2020, "1", "u1", "1A", 200, t + dt.timedelta(hours=1), "First text."),
        (3, "AA", 2020, "1", "u1", "1A", 200, t + dt.timedelta(hours=2), "Second text."),
        (4, "AA", 2020, "1", "u1", "1A", 200, t + dt.timedelta(hours=2), "Tie text, greater id."),
        (5, "AA", 2020, "1", "u1", "1A", 500, t + dt.timedelta(hours=3), None),
        (6, "AA", 2020, "1", "u1", "7", 200, t, "  \n "),
        (7, "BB", 2021, None, "u2", "1A", 404, t, None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["response_id"]: (r["usable"], r["accepted"], r["latest"], r["outcome"])
           for r in acceptance_history(df).collect()}
    assert got == {
        1: (False, False, False, "failed"),
        2: (True, False, False, "superseded"),
        3: (True, False, False, "superseded"),
        4: (True, True, False, "accepted"),
        5: (False, False, True, "failed"),
        6: (False, False, True, "empty"),
        7: (False, False, True, "failed"),
    }
    acc = {r["document_url"]: r["text"] for r in section_acceptance(df).collect()}
    assert acc == {"u1": "Tie text, greater id.", "u2": None}
