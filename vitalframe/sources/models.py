"""A folder of fitted models: every version stays, and the newest one is read back for scoring."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from vitalframe.session import ensure_checkpoint_dir

_VERSION = "version string, saved_at timestamp, model string, metrics map<string,double>, passed boolean, parts array<string>, medians array<struct<feature:string,median:double>>"


class ModelVersion(NamedTuple):
    """A saved model: its fitted parts by name, and the training medians that stand for missing features."""

    version: str
    model: str
    metrics: dict[str, float]
    parts: dict[str, PipelineModel]
    medians: dict[str, float]

    def filled(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the model's features as doubles, nulls and NaN replaced by their medians."""
        features = {f: F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(None)), F.lit(m)) for f, m in self.medians.items()}
        return rows.withColumns(features)


def save_version(
    spark: SparkSession, folder: str, model: str, parts: dict[str, PipelineModel], medians: dict[str, float], metrics: dict[str, float], passed: bool,
    reports: dict[str, DataFrame] | None = None,
) -> str:
    """Save a fitted model as the newest version in ``folder`` and return the version's name.

    The version is listed only after all its parts and ``reports`` are written, so a save that broke off is never read.
    """
    now = dt.datetime.now(dt.timezone.utc)
    version = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    for name, part in parts.items():
        part.write().save(f"{folder}/{version}/parts/{name}")
    for name, report in (reports or {}).items():
        report.write.parquet(f"{folder}/{version}/{name}")
    row = (version, now, model, {k: float(v) for k, v in metrics.items()}, passed, list(parts), [(f, float(m)) for f, m in medians.items()])
    spark.createDataFrame([row], _VERSION).coalesce(1).write.mode("append").parquet(f"{folder}/versions")
    return version


def newest_version(spark: SparkSession, folder: str) -> ModelVersion | None:
    """The newest version in ``folder`` that passed its gate, or none if there is no such version."""
    try:
        versions = spark.read.schema(_VERSION).parquet(f"{folder}/versions")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    found = versions.filter("passed").orderBy(F.desc("saved_at"), F.desc("version")).first()
    if found is None:
        return None
    parts = {name: PipelineModel.load(f"{folder}/{found['version']}/parts/{name}") for name in found["parts"]}
    return ModelVersion(found["version"], found["model"], found["metrics"], parts, {m["feature"]: m["median"] for m in found["medians"]})


def model_folder(spark: SparkSession, root: str, name: str) -> str:
    """Folder in the shared storage for the models that are trained on the tables in ``root``."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/models/{name}-{hashlib.sha256(root.encode()).hexdigest()[:16]}"
