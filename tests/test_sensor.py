import pytest

from tests.oracle import assert_same
from vitalframe.plans import sensor as S
from vitalframe.plans import sensor_sql as Q
from vitalframe.session import read_table


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return read_table(spark, small_dir, "sensor_lines")


@pytest.mark.parametrize(
    "fn,sql",
    [
        (S.sensor_clean, Q.SENSOR_CLEAN_SQL),
        (S.sensor_quarantine, Q.SENSOR_QUARANTINE_SQL),
        (S.sensor_cleaning_summary, Q.SENSOR_CLEANING_SUMMARY_SQL),
        (S.sensor_stamina, Q.SENSOR_STAMINA_SQL),
    ],
)
def test_matches_sql(lines, small_dir, fn, sql):
    assert_same(fn(lines), sql, small_dir, ["sensor_lines"], digits=4)


def test_odd_rows(spark):
    # Made-up lines covering each dirty shape the parser must handle.
    rows = [
        ("d/data_1_accel_phone.txt", 1, "1,A,10,1.0,2.0,3.0;"),
        ("d/data_1_accel_phone.txt", 2, "1,A,10,1.0,2.0,3.0;"),
        ("d/data_1_accel_phone.txt", 3, "   "),
        ("d/data_1_accel_phone.txt", 4, "1,A,11,1.0,2.0,3.0,9;"),
        ("d/data_1_accel_phone.txt", 5, "1,N,12,NaN,2.0"),
        ("d/data_1_accel_phone.txt", 6, ",b ,,999.0,0,0 ; "),
        ("d/data_1_gyro_phone.txt", 1, "1,A,13,1.0,2.0,3.0;"),
        ("d/data_2_accel_watch.txt", 1, "2, C ,14,0.5,0.5,0.5 ;  "),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    clean = S.sensor_clean(lines).collect()
    assert [(r.user, r.activity, r.timestamp) for r in clean] == [(1, "A", 10), (2, "C", 14)]
    assert clean[0].source_file == "d/data_1_accel_phone.txt"
    quarantine = {tuple(r.issue_codes) for r in S.sensor_quarantine(lines).collect()}
    assert quarantine == {
        ("invalid_activity", "missing_x", "missing_z"),
        ("missing_user", "invalid_activity", "missing_timestamp", "extreme_magnitude"),
    }
    summary = S.sensor_cleaning_summary(lines).collect()[0]
    assert (summary.raw_rows, summary.duplicate_rows, summary.clean_rows, summary.rejected_rows) == (5, 1, 2, 2)
    assert summary.reject_pct == 40.0 and summary.passed is False


def test_numbering_splits_hot_group(spark):
    from pyspark.sql import functions as F

    from vitalframe.operators.sequence import number_within_groups, running_sum_by_index

    # One key holds most rows, so it must span several range partitions.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 7).alias("k"),
        (F.col("id") * 7919 % 5003).alias("o"),
        F.col("id").alias("v"),
    )
    got = number_within_groups(df, ["k"], ["o", "v"], partitions=6).select("k", "o", "v", "position")
    from pyspark.sql import Window

    want = df.withColumn("position", F.row_number().over(Window.partitionBy("k").orderBy("o", "v")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    sums = running_sum_by_index(want.withColumn("d", F.col("v").cast("double")), ["k"], "position", "d", "s", chunk=37)
    want_sum = want.withColumn(
        "s", F.sum(F.col("v").cast("double")).over(Window.partitionBy("k").orderBy("position"))
    )
    diff = sums.join(want_sum, ["k", "position"]).filter(F.abs(sums["s"] - want_sum["s"]) > 1e-6)
    assert diff.count() == 0
