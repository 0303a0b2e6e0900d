import datetime as dt
import json

from pyspark.sql import functions as F

from vitalframe.streaming.exports import export_day, read_export, stream_export

SCHEMA = "doc_path string, collection string, update_time timestamp, doc string"


def _event(name, day_of_month, micros=0, metric="speed", day="2026-01-20"):
    doc = {"day": day, "metric": metric, "score": None}
    return (f"users/u1/metric_events/{name}", "metric_events", dt.datetime(2026, 1, day_of_month, 8, 0, 0, micros), json.dumps(doc))


def test_late_versions_and_repeats_are_written_once(spark, tmp_path):
    feed, out, side = (str(tmp_path / name) for name in ("feed", "out", "side"))
    runs = [
        [_event("a", 10), _event("a", 10, micros=1), _event("x", 11, metric=None)],
        [_event("b", 20), _event("a", 10), _event("y", 12, day=None), _event("x", 11, metric=None)],
        [_event("c", 2), _event("b", 20), _event("d", 3, day="2025-12-01")],
    ]
    for rows in runs:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        for _ in range(2):
            stream_export(spark, feed, out, side, str(tmp_path / "checkpoint"), SCHEMA).awaitTermination()
    written = sorted((r["eventId"], r["update_time"].day, r["update_time"].microsecond) for r in read_export(spark, out).collect())
    assert written == [("a", 10, 0), ("a", 10, 1), ("b", 20, 0), ("c", 2, 0), ("d", 3, 0)]
    assert sorted(r["eventId"] for r in read_export(spark, side).collect()) == ["x", "y"]


def test_day_export_returns_what_it_wrote(spark, tmp_path):
    docs = spark.createDataFrame([_event("a", 20), _event("b", 20, metric="stamina"), _event("c", 21, day="2026-01-21")], SCHEMA)
    for day, names in (("2026-01-20", ["a", "b"]), ("2026-01-21", ["c"]), ("2026-01-20", ["a", "b"])):
        rows = export_day(docs, day, str(tmp_path / "out"), require_validation=False).collect()
        assert sorted(r["eventId"] for r in rows) == names
        assert all(json.loads(r["doc"]) == {"uid": "u1", "eventId": r["eventId"], "day": day, "metric": r["metric"], "score": None} for r in rows)
    assert spark.read.text(str(tmp_path / "out")).select(F.count("*")).first()[0] == 3


def test_a_stream_batch_writes_few_files(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), tmp_path / "out"
    rows = [_event(f"e{i}", 20, micros=i, day=f"2026-01-{i % 10 + 10}") for i in range(400)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(feed)
    stream_export(spark, feed, str(out), str(tmp_path / "side"), str(tmp_path / "checkpoint"), SCHEMA).awaitTermination()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert read_export(spark, str(out)).count() == 400
    assert len(list(out.glob("day=*/**/*.json"))) < 10 + tasks
