"""Readers, writers and serving formats round-trip through fresh folders."""

import os
import tempfile
from encore.sources import readers
from encore.sources.sinks import export_training_tsv, write_tsv


def test_delimited_round_trip(spark):
    out = tempfile.mkdtemp(prefix="encore-tsv-")
    df = spark.createDataFrame([(1, "a", 2.5), (2, None, 3.0)], "k long, s string, x double")
    write_tsv(df, ["k", "s", "x"], out)
    back = readers.read_delimited(spark, out, "k long, s string, x double", "\t")
    assert sorted((r.k, r.s or None, r.x) for r in back.collect()) == [(1, "a", 2.5), (2, None, 3.0)]


def test_ragged_lines(spark):
    out = tempfile.mkdtemp(prefix="encore-ragged-")
    with open(os.path.join(out, "part.txt"), "w") as fh:
        fh.write("10\t5:a:1\t6:b:2\n11\n12\t7:c:3\n")
    rows = readers.ragged_fields(readers.read_lines(spark, out))
    assert sorted(tuple(r) for r in rows.collect()) == [("10", "5:a:1", 1), ("10", "6:b:2", 2), ("12", "7:c:3", 1)]


def test_json_dump(spark):
    out = tempfile.mkdtemp(prefix="encore-json-")
    with open(os.path.join(out, "d.json"), "w") as fh:
        fh.write('{"userid": 1, "artistid": 9}\n{"userid": 2}\n')
    df = readers.read_json_dump(spark, out, "userid long, artistid long")
    assert sorted((tuple(r) for r in df.collect()), key=repr) == sorted([(1, 9), (2, None)], key=repr)


def test_training_tsv_flattens_vectors(spark):
    out = tempfile.mkdtemp(prefix="encore-train-")
    df = spark.createDataFrame([(1.0, [0.0, 1.0], 1)], "a double, v array<double>, label int")
    export_training_tsv(df, ["a", "v"], "label", out)
    text = spark.read.text(out).first()[0]
    assert text == "1.0\t0.0\t1.0\t1"


def test_trip_text_ingest(spark):
    from encore.operators.trips import ingest_text

    # Trip lines made up for the test, including broken ones on purpose.
    lines = spark.createDataFrame([
        ("key,fare_amount,pickup_datetime,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,passenger_count",),
        ("k1,7.5,2024-01-07 18:30:00 UTC,-73.9,40.7,-73.95,40.75,1",),
        ("k2,,2024-01-07 18:30:00 UTC,-73.9,40.7,-73.95,40.75,1",),
        ("k3,7.5,2024-02-30 18:30:00 UTC,-73.9,40.7,-73.95,40.75,1",),
        ("k4,7.5,2024-01-07 18:30:00 UTC,-73.9,40.7",),
    ], "value string")
    got = ingest_text(lines).collect()
    assert [(r.key, r.fare_amount, r.passenger_count) for r in got] == [("k1", 7.5, 1)]


def test_extract_log_fields(spark):
    from encore.operators.logs import extract_log_fields

    # Log rows made up for the test.
    log = spark.createDataFrame([
        (1, "impress", {"page": "addfollow", "resourceid": "5", "alg": "a"}, None),
        (2, "click", {"page": "addfollow", "resourceid": "6"}, None),
        (3, "impress", {"page": "home", "resourceid": "7"}, None),
    ], "userid long, action string, props map<string,string>, ds date")
    out = extract_log_fields(log, {"page": "addfollow"}, {"friendid": "resourceid", "alg": "alg"}, ["impress"])
    assert [(r.userid, r.friendid, r.alg) for r in out.collect()] == [(1, "5", "a")]


def test_day_window_readers(spark):
    import datetime as dt

    from encore.sources.tables import read_day_offsets, read_snapshot, read_trailing_days

    d = dt.date(2026, 11, 30)
    df = spark.createDataFrame([(d - dt.timedelta(days=i), "impress" if i % 2 else "click") for i in range(-1, 10)],
                               "ds date, action string")
    trailing = sorted(r.ds for r in read_trailing_days(df, d, 4).collect())
    assert trailing == [d - dt.timedelta(days=i) for i in (3, 2, 1, 0)]
    offsets = sorted(r.ds for r in read_day_offsets(df, d, [-1, -3, -5, -7]).collect())
    assert offsets == [d - dt.timedelta(days=i) for i in (7, 5, 3, 1)]
    one = read_snapshot(df, d - dt.timedelta(days=1), action="impress").collect()
    assert [(r.ds, r.action) for r in one] == [(d - dt.timedelta(days=1), "impress")]


def test_materialize_and_job_folders(spark, out_dir):
    from encore.sources.sinks import materialize, path_exists
    from encore.sources.workspace import job_dir

    df = spark.range(0, 50).withColumnRenamed("id", "k")
    back = materialize(df, os.path.join(out_dir, "m"))
    assert sorted(r.k for r in back.collect()) == list(range(50))
    assert path_exists(spark, os.path.join(out_dir, "m")) and not path_exists(spark, os.path.join(out_dir, "none"))
    assert job_dir(spark, "j", "/data/a", out_dir) == out_dir.rstrip("/") + "/j"
    a, b = job_dir(spark, "j", "/data/a"), job_dir(spark, "j", "/data/b")
    assert a != b and a.endswith("/j") and job_dir(spark, "j", "/data/a/") == a
