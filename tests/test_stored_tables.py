"""Tables that are kept in storage from one run to the next."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from vitalframe.plans import rolling_profile as R
from vitalframe.plans.daily import daily_joined_from
from vitalframe.session import read_table
from vitalframe.sources.current_documents import apply_delivery, current_documents
from vitalframe.sources.documents import COLLECTIONS, newest_documents

DOCS = "doc_path string, collection string, update_time timestamp, doc string"


def test_deliveries_in_any_order_give_the_newest_versions(spark, small_dir, tmp_path):
    docs = read_table(spark, small_dir, "app_documents")
    again = docs.sample(0.01, 3).selectExpr("doc_path", "collection", "update_time - interval 1 day update_time", "'{}' doc")
    rows = docs.unionByName(again).withColumn("part", F.pmod(F.xxhash64("doc_path", "update_time"), F.lit(3))).persist()
    want = {tuple(r) for r in newest_documents(docs, COLLECTIONS).select("doc_path", "collection", "update_time", "doc").collect()}
    for name, order in (("one", [0, 1, 2]), ("two", [2, 1, 0, 1])):
        for part in order:
            apply_delivery(rows.filter(F.col("part") == part), str(tmp_path / name), buckets=4)
        found = current_documents(spark, str(tmp_path / name)).collect()
        assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_a_delivery_rewrites_only_what_it_touches(spark, tmp_path):
    root, time = str(tmp_path / "table"), dt.datetime(2026, 1, 1)
    assert current_documents(spark, root).count() == 0
    first = spark.createDataFrame([(f"users/{i}", "users", time, "a") for i in range(50)], DOCS)
    apply_delivery(first, root)
    apply_delivery(first.limit(0), root)
    apply_delivery(spark.createDataFrame([("users/7", "users", time + dt.timedelta(1), "b"), ("users/8", "users", time - dt.timedelta(1), "b"), (None, "users", time, "b")], DOCS), root)
    folders = sorted(p for p in (tmp_path / "table").iterdir() if p.name.startswith("delivery-"))
    assert len(folders) == 2 and len([p for p in folders[1].iterdir() if p.name.startswith("bucket=")]) <= 2
    assert {r.doc_path: r.doc for r in current_documents(spark, root).collect()} == {f"users/{i}": "b" if i == 7 else "a" for i in range(50)}
    # A write that broke off before it was listed.
    first.withColumn("bucket", F.lit(1)).write.partitionBy("bucket").parquet(f"{root}/delivery-000009-broken")
    assert current_documents(spark, root).count() == 50


def test_merged_profile_is_close_to_a_fresh_one(spark, tmp_path):
    rng, day = random.Random(4), dt.date(2026, 1, 1)
    rows = [(f"u{rng.randint(0, 700)}", day + dt.timedelta(rng.choice([0, 1, 2, 5, 40])), rng.gauss(5, 2) if i % 4 else None, None, i % 3) for i in range(4000)]
    table = spark.createDataFrame([*rows, ("u", None, 1.0, 1.0, 1)], "user_id string, date date, hours double, nothing double, n int")
    folder = str(tmp_path / "summaries")
    R.write_daily_summaries(table.filter("date < '2026-01-03' or date is null"), folder)
    R.write_daily_summaries(table.filter("date >= '2026-01-02'"), folder)
    found = {(r.date, r.column_name): r for r in R.rolling_column_profile(spark.read.parquet(folder), days=5).collect()}
    assert len(found) == 5 * 5
    for end in {r[1] for r in rows}:
        span = [r for r in rows if end - dt.timedelta(5) < r[1] <= end]
        for i, name in enumerate(["user_id", "date", "hours", "nothing", "n"]):
            values, got = [r[i] for r in span if r[i] is not None], found[end, name]
            assert (got.table_rows, got.missing_count) == (len(span), len(span) - len(values))
            assert got.distinct_estimate == pytest.approx(len(set(values)), rel=0.05, abs=1)
            if name in ("hours", "n"):
                assert (got.min, got.max) == (min(values), max(values)) and got.mean == pytest.approx(statistics.mean(values))
                assert sum(v < got.median_estimate for v in values) <= 0.53 * len(values) >= sum(v > got.median_estimate for v in values)
            else:
                assert (got.mean, got.min, got.max, got.median_estimate) == (None,) * 4


def test_profile_of_all_days_agrees_with_the_daily_table(spark, small_dir, tmp_path):
    joined = daily_joined_from(read_table(spark, small_dir, "app_documents")).persist()
    R.write_daily_summaries(joined, str(tmp_path / "s"))
    last = R.rolling_column_profile(spark.read.parquet(str(tmp_path / "s")), days=400).orderBy(F.desc("date")).limit(len(joined.columns)).collect()
    row = joined.agg(F.count(F.lit(1)).alias("n"), F.count("bmr").alias("bmr"), F.avg("sleep_hours").alias("mean")).first()
    found = {r.column_name: r for r in last}
    assert set(found) == set(joined.columns) and found["bmr"].missing_count == row.n - row.bmr
    assert found["sleep_hours"].mean == pytest.approx(row.mean)
