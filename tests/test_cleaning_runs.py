import pytest

from vitalframe.plans import sensor
from vitalframe.plans.cleaning_runs import GateFailed, lifting_session_run, sensor_stamina_run

LINES = "source_file string, line_no bigint, line string"
SETS = ("source_file string, row_no bigint, user_id bigint, date string, workout_name string, exercise_name string, "
        "set_order string, weight string, reps string, distance string, seconds string, notes string")


def _lines(spark, bad, name="a_accel_1.txt"):
    good = [(name, i, f"{1600 + i % 2},A,{i},1.0,2.0,3.0;") for i in range(20)]
    return spark.createDataFrame(good + [(name, 100 + i, f"1700,Z,{i},1.0,2.0,3.0;") for i in range(bad)], LINES)


def test_sensor_run_writes_all_outputs_and_repeats(spark, tmp_path):
    want = {("clean", 20, 2), ("quarantine", 2, 1), ("stamina", 2, 2), ("activity_report", 1, None)}
    for _ in range(2):
        assert {tuple(r) for r in sensor_stamina_run(_lines(spark, 2), str(tmp_path)).collect()} == want
    assert spark.read.parquet(str(tmp_path / "clean")).select("run_ts").distinct().count() == 2
    assert {r.issues for r in spark.read.option("header", True).csv(str(tmp_path / "quarantine")).collect()} == {"invalid_activity"}


def test_failed_gate_keeps_the_cleaned_rows_only(spark, tmp_path):
    with pytest.raises(GateFailed):
        sensor_stamina_run(_lines(spark, 5), str(tmp_path))
    assert sorted(p.name for p in tmp_path.iterdir()) == ["clean", "quarantine", "run_metrics"]


def test_no_matching_file_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        sensor.sensor_clean(_lines(spark, 0, "a_gyro_1.txt"))


def test_lifting_run_sums_one_snapshot(spark, tmp_path):
    rows = [("f", i, 7 if i % 2 else None, f"2026-01-0{1 + i // 4} 10:00:00", "Push", "Bench", str(1 + i), "50", "10", None, None, None) for i in range(12)]
    for _ in range(2):
        found = {tuple(r) for r in lifting_session_run(spark.createDataFrame(rows, SETS), str(tmp_path)).collect()}
        assert found == {("clean", 12, 1), ("quarantine", 0, 0), ("sessions", 6, 2)}
    assert not (tmp_path / "quarantine").exists()
