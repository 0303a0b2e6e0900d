import datetime as dt
import random

import numpy as np

from vitalframe.plans import forecast_search as FS
from vitalframe.plans.forecast import TARGETS


def test_settings_are_seeded_and_drawn_from_the_space():
    a, b = FS.sample_settings(), FS.sample_settings()
    assert a == b and len(a) == FS.TRIALS
    for s in a:
        for k, v in s.items():
            assert v in FS.SEARCH_SPACE[k]


def test_folds_cover_every_row_once(spark):
    rows = [(f"u{i % 7}", dt.date(2026, 1, 1) + dt.timedelta(days=i)) for i in range(300)]
    df = spark.createDataFrame(rows, "user_id string, ref_date date")
    got = FS.with_folds(df).collect()
    assert len(got) == 300
    sizes = np.bincount([r._fold for r in got], minlength=FS.FOLDS)
    assert sizes.min() > 50 and sizes.sum() == 300


def _pearson(x, y):
    x, y = np.asarray(x, float), np.asarray(y, float)
    if len(x) < 2 or x.std() == 0 or y.std() == 0:
        return 0.0
    return round(float(np.corrcoef(x, y)[0, 1]), 4)


def test_sensitivity_matches_numpy(spark):
    settings = FS.sample_settings(12, seed=3)
    rnd = random.Random(5)
    rows = []
    for t, s in enumerate(settings):
        rows.append({"trial": t, **{k: float(v) for k, v in s.items()}, "cv_rmse": 1.0 + rnd.random()})
    # a constant parameter has no defined correlation and reports 0
    for r in rows:
        r["reg_lambda"] = 1.5
    df = spark.createDataFrame(rows)
    got = {r.parameter: r.correlation for r in FS.parameter_sensitivity(df).collect()}
    assert list(got) == FS.PARAMETERS
    for p in FS.PARAMETERS:
        want = _pearson([r[p] for r in rows], [-r["cv_rmse"] for r in rows])
        assert abs(got[p] - want) < 1e-4, p
    assert got["reg_lambda"] == 0.0


def test_sensitivity_of_one_trial_is_zero(spark):
    row = {"trial": 0, **{k: float(v[0]) for k, v in FS.SEARCH_SPACE.items()}, "cv_rmse": 2.0}
    got = FS.parameter_sensitivity(spark.createDataFrame([row])).collect()
    assert len(got) == len(FS.PARAMETERS) and all(r.correlation == 0.0 for r in got)


def test_search_ranks_trials(spark):
    # Made-up training matrix: two features, targets a noisy linear function of them.
    rnd = random.Random(11)
    rows = []
    for i in range(120):
        x1, x2 = rnd.random(), rnd.random()
        targets = [3 * x1 - x2 + h * 0.1 + rnd.gauss(0, 0.05) for h in range(len(TARGETS))]
        if i % 10 == 0:
            targets[-1] = None
        rows.append((f"u{i % 9}", dt.date(2026, 1, 1) + dt.timedelta(days=i), "train" if i < 100 else "test",
                     x1, None if i % 13 == 0 else x2, *targets))
    schema = "user_id string, ref_date date, part string, x1 double, x2 double, " + ", ".join(
        f"{t} double" for t in TARGETS
    )
    matrix = spark.createDataFrame(rows, schema)
    space = {**FS.SEARCH_SPACE, "n_estimators": [3, 5], "max_depth": [2, 3]}
    got = FS.forecast_random_search(matrix, trials=3, folds=2, space=space).orderBy("rank").collect()
    assert [r.rank for r in got] == [1, 2, 3]
    assert [r.best for r in got] == [True, False, False]
    assert all(r.cv_rmse > 0 for r in got)
    assert got[0].cv_rmse <= got[1].cv_rmse <= got[2].cv_rmse
    assert sorted(r.trial for r in got) == [0, 1, 2]
