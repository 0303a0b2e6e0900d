"""Batch scoring of manifest images with a caller-supplied image-labelling model.

Images are spread over Spark tasks by a hash of their path; inside a task, ``mapInPandas`` hands Arrow
batches of rows to a small thread pool, because a hosted model spends its time waiting on the network.
Each task builds its own predictor once (a client or a loaded model), so nothing large travels with the
closure. A failing image gives a row with null prediction and ``error: <message>`` in the notes; the job
itself never fails on one image.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.plans.images import _manifest

Predictor = Callable[[dict], dict]
SCORES_SCHEMA = "image_path string, true_label string, predicted_food string, confidence double, notes string"
COLUMNS = ["image_path", "true_label", "predicted_food", "confidence", "notes"]
# Model calls in flight per task.
THREADS_PER_TASK = 8
# Confidence the offline stand-in reports for every image.
OFFLINE_CONFIDENCE = 0.85


def _number(x) -> float | None:
    try:
        v = float(x)
    except (TypeError, ValueError):
        return None
    return v if math.isfinite(v) else None


def _text(x) -> str | None:
    return None if x is None else str(x)


def score_one(predict: Predictor, row: dict) -> dict:
    """Score one image; any error becomes the row's notes instead of an exception."""
    base = {"image_path": row.get("image_path"), "true_label": row.get("label")}
    try:
        pred = predict(row) or {}
        return {**base, "predicted_food": _text(pred.get("predicted_food")),
                "confidence": _number(pred.get("confidence")), "notes": _text(pred.get("notes", ""))}
    except Exception as e:  # one bad image must not fail the task
        return {**base, "predicted_food": None, "confidence": None, "notes": f"error: {e}"}


def score_images(images: DataFrame, make_predictor: Callable[[], Predictor], partitions: int | None = None,
                 threads: int = THREADS_PER_TASK) -> DataFrame:
    """Score every row of ``images`` (``image_path``, ``label`` and any columns the predictor reads).

    ``make_predictor`` runs once per task and returns a function from a row (a dict) to a dict with
    ``predicted_food``, ``confidence`` and ``notes``. ``partitions`` sets how many tasks share the images;
    by default the input's own partitioning is kept.
    """
    rows = images.repartition(partitions, "image_path") if partitions else images

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        predict = make_predictor()
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                records = pdf.to_dict("records")
                out = list(pool.map(lambda r: score_one(predict, r), records))
                yield pd.DataFrame(out, columns=COLUMNS)

    return rows.mapInPandas(run, SCORES_SCHEMA)


def offline_predictor() -> Predictor:
    """Stand-in model for runs without a hosted model: echoes the true label in display form with a fixed
    confidence. Like a real model it cannot score an image the store does not hold."""

    def predict(row: dict) -> dict:
        if not row.get("exists", True):
            raise FileNotFoundError(f"{row['image_path']} is not in the image store")
        return {"predicted_food": str(row["label"]).replace("_", " "), "confidence": OFFLINE_CONFIDENCE,
                "notes": "mock_mode"}

    return predict


def manifest_images(manifest: DataFrame) -> DataFrame:
    """One row per distinct image of the manifest with its label and whether the store has it."""
    return manifest.groupBy("image_path").agg(F.min("label").alias("label"), F.max("exists").alias("exists"))


def vision_batch_inference(manifest: DataFrame, make_predictor: Callable[[], Predictor] = offline_predictor,
                           partitions: int | None = None) -> DataFrame:
    """Score each distinct manifest image once with the caller's model."""
    return score_images(manifest_images(manifest), make_predictor, partitions)


def vision_batch_inference_at(spark, root: str) -> DataFrame:
    return vision_batch_inference(_manifest(spark, root))
