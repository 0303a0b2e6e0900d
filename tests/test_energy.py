from tests.oracle import assert_same
from vitalframe.plans import behavior_sql as Q
from vitalframe.plans import energy as EN
from vitalframe.session import read_table


def test_survey_table_matches_sql(spark, small_dir):
    got = EN.survey_energy_table(read_table(spark, small_dir, "sleep_survey"))
    assert_same(got, Q.SURVEY_ENERGY_TABLE_SQL, small_dir, ["sleep_survey"], digits=6)


def test_holdout_is_exact_and_stable(spark, small_dir):
    table = EN.survey_energy_table(read_table(spark, small_dir, "sleep_survey"))
    n = table.count()
    a = {tuple(r) for r in EN.energy_holdout_split(table).collect()}
    b = {tuple(r) for r in EN.energy_holdout_split(table.repartition(3)).collect()}
    assert a == b and sum(1 for _, p in a if p == "test") == -(-n // 5)


def test_label_is_null_with_missing_input(spark):
    # Made-up daily rows: one complete, one without quiz accuracy.
    rows = [("u", "2026-01-01", 0.5, 0.8, 2), ("u", "2026-01-02", 0.5, None, 2)]
    df = spark.createDataFrame(rows, "user_id string, date string, s double, a double, n int")
    from pyspark.sql import functions as F

    got = [r.e for r in df.select(EN.energy_label(F.col("s"), F.col("a"), F.col("n").cast("double")).alias("e")).collect()]
    assert got == [round(55 * 0.5 + 35 * 0.8 + 10 * 2 / 5, 2), None]


def test_training_rows_are_in_few_partitions(spark):
    for rows, partitions in [(1_000, 1), (200_000, 3), (600_000, 3), (1_200_000, 5)]:
        table = spark.range(0, rows, 1, 16).withColumnRenamed("id", "user_id")
        frame = EN.training_frame(table, table.selectExpr("user_id", "'train' AS part"))
        assert frame.rdd.getNumPartitions() == partitions and frame.count() == rows
        frame.unpersist()
