"""The stored pictures of the food-image set: are they whole, do they recur, and a labeller that learns from their pixels."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalframe.functions.png import SIGNATURE, decode_png
from vitalframe.functions.text import strip_ws
from vitalframe.plans.images import IMAGE_ROOT
from vitalframe.session import ensure_checkpoint_dir, read_table, work_dir

# The last chunk of every whole PNG file, and the smallest size of a file with all chunks.
END_CHUNK = "0000000049454E44AE426082"
MIN_BYTES = 45
TREES, DEPTH, SEED = 100, 12, 42
ROWS_PER_PARTITION = 100_000


def listed_images(lists: DataFrame, root: str = IMAGE_ROOT) -> DataFrame:
    """One row per listed image, with its label and which lists name it."""
    item = strip_ws(F.col("line"))
    named = lists.filter(item != "").select(
        F.concat(F.lit(f"{root}/"), item, F.lit(".jpg")).alias("image_path"), F.substring_index(item, "/", 1).alias("label"), "list_name"
    )
    return named.groupBy("image_path", "label").agg(
        F.max(F.col("list_name") == "train").alias("in_train"), F.max(F.col("list_name") == "test").alias("in_test")
    )


def _bytes(start: int, size: int) -> Column:
    return F.hex(F.substring(F.col("content"), start, size))


def picture_headers(contents: DataFrame) -> DataFrame:
    """Status, size and digest of every stored file (``path``, ``content``), read from the bytes at its start and end."""
    whole = (F.octet_length("content") >= MIN_BYTES) & (_bytes(1, 8) == SIGNATURE.hex().upper()) & (_bytes(-12, 12) == END_CHUNK)
    status = F.when(F.col("content").isNull(), "missing").when(F.octet_length("content") == 0, "empty").when(whole, "ok").otherwise("damaged")
    read = contents.select(F.col("path").alias("image_path"), status.alias("status"), _bytes(17, 4).alias("_w"), _bytes(21, 4).alias("_h"), F.sha2("content", 256).alias("_digest"))
    ok = F.col("status") == "ok"
    return read.select(
        "image_path", "status", F.when(ok, F.conv("_w", 16, 10).cast("bigint")).alias("width"), F.when(ok, F.conv("_h", 16, 10).cast("bigint")).alias("height"),
        F.when(ok, F.col("_digest")).alias("digest"),
    )


def image_content_audit(lists: DataFrame, contents: DataFrame) -> DataFrame:
    """Check the stored picture of every listed image.

    ``status`` is ``ok``, ``damaged``, ``empty`` or ``missing``. For whole pictures: ``width``, ``height``, ``copies`` (listed
    images with the same bytes, itself included), ``in_both_lists`` (whether both lists name one of these) and ``labels``
    (their distinct labels). Only headers and digests are joined, never the pictures.
    """
    images = listed_images(lists).join(picture_headers(contents), "image_path", "left")
    groups = images.filter(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"), (F.max("in_train") & F.max("in_test")).alias("in_both_lists"), F.size(F.collect_set("label")).cast("bigint").alias("labels")
    )
    return images.join(groups, "digest", "left").select(
        "image_path", "label", F.coalesce("status", F.lit("missing")).alias("status"), "width", "height", "copies", "in_both_lists", "labels"
    )


def describe_picture(pixels: np.ndarray) -> list[float]:
    """Numbers that tell dishes apart wherever they lie: colours of dish and table, their contrast, spread and the dish's share.

    The table's colour is first taken from the edge of the picture and the dish's from the pixels most unlike it. Then
    every pixel goes to the nearer of both.
    """
    colours = pixels.reshape(-1, 3).astype(float)
    edge = np.concatenate([pixels[0], pixels[-1], pixels[:, 0], pixels[:, -1]])
    from_table = np.abs(colours - np.median(edge, axis=0)).sum(axis=1)
    unlike = np.argsort(-from_table, kind="stable")[: max(1, len(colours) // 8)]
    dish = np.abs(colours - np.median(colours[unlike], axis=0)).sum(axis=1) < from_table
    parts = [colours[part] if part.any() else colours for part in (dish, ~dish)]
    (front, back), spreads = [p.mean(axis=0) for p in parts], [p.std(axis=0) for p in parts]
    rows, columns = np.nonzero(dish.reshape(pixels.shape[:2]))
    reach = [float(places.std()) / size if len(places) else 0.0 for places, size in zip((rows, columns), pixels.shape[:2], strict=True)]
    return [*front.tolist(), *back.tolist(), *(front - back).tolist(), *np.concatenate(spreads).tolist(), float(dish.mean()), *reach]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def picture_features(contents: pd.Series) -> pd.Series:
    """``describe_picture`` of each file; null if it can't be decoded."""
    decoded = (decode_png(content) for content in contents)
    return pd.Series([None if pixels is None or not pixels.size else describe_picture(pixels) for pixels in decoded], dtype=object)


def food_image_classifier(lists: DataFrame, contents: DataFrame, folder: str) -> DataFrame:
    """Learn the labels of the pictures in the train list and label all other listed pictures.

    Pictures that are missing, damaged or can't be decoded are left out. The model sees numbers made from pixels only. It is
    saved in ``folder`` as ``model`` and the result as JSON lines in ``predictions``. Returns ``image_path``, ``true_label``,
    ``predicted_label`` and ``confidence`` (0 to 1). Fails when there is no picture to learn from.
    """
    spark = lists.sparkSession
    ensure_checkpoint_dir(spark)
    whole = picture_headers(contents).filter("status = 'ok'").select("image_path")
    described = contents.select(F.col("path").alias("image_path"), picture_features("content").alias("numbers")).filter("numbers is not null")
    pictures = listed_images(lists).join(whole, "image_path").join(described, "image_path")
    pictures = pictures.select("image_path", F.col("label").alias("true_label"), "in_train", array_to_vector("numbers").alias("features")).checkpoint()
    train = pictures.filter("in_train")
    count = train.count()
    if not count:
        raise ValueError("no whole picture in the train list")
    labels = StringIndexer(inputCol="true_label", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep").fit(train)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    names = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels.labels)
    model = Pipeline(stages=[forest, names]).fit(labels.transform(train).coalesce(1 + count // ROWS_PER_PARTITION))
    model.write().save(f"{folder}/model")
    confidence = F.array_max(vector_to_array("probability"))
    labelled = model.transform(pictures.filter("not in_train")).select("image_path", "true_label", "predicted_label", confidence.alias("confidence"))
    labelled.write.json(f"{folder}/predictions")
    return spark.read.schema(labelled.schema).json(f"{folder}/predictions")


# Queries over a folder of tables: each takes a session and the folder holding the tables.


def image_content_audit_at(spark, root: str) -> DataFrame:
    return image_content_audit(read_table(spark, root, "image_lists"), read_table(spark, root, "image_contents"))


def food_image_classifier_at(spark, root: str) -> DataFrame:
    return food_image_classifier(read_table(spark, root, "image_lists"), read_table(spark, root, "image_contents"), work_dir(spark, "food-labeller"))
