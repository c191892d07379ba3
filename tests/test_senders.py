import datetime as dt

from tillpoint.operators.senders import file_arrival_lag_by_sender


def test_lag_per_sender(spark):
    landed = dt.datetime(2024, 3, 11, 23, 0, tzinfo=dt.timezone.utc)
    # Made-up lines: a repeat, an unreadable date and a file without a sender.
    rows = [("in/a.csv", "1", "3/1/2024"), ("in/a.csv", "1", "3/1/2024"), ("in/a.csv", "2", "3/10/2024")]
    rows += [("in/a.csv", "3", "2/30/2024"), ("b.csv", "1", "3/12/2024")]
    raw = spark.createDataFrame(
        [(*r, landed) for r in rows], "source_file string, row_id string, order_date string, received_at timestamp"
    )
    senders = spark.createDataFrame([("in/a.csv", " snd-01 ")], "source_file string, sender_id string")
    got = sorted(tuple(r) for r in file_arrival_lag_by_sender(raw, senders).collect())
    month = dt.date(2024, 3, 1)
    assert got == [("", None, month, 1, 1, 1, -1.0, -1.0, -1), ("in", "SND-01", month, 1, 3, 2, 5.5, 5.5, 10)]
