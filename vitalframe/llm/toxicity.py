"""Toxicity scores from two Kneser-Ney models of how words are spelt, one for each class of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalframe.llm.storage import put_back, saved, set_apart
from vitalframe.llm.words import earlier_letters, slices, spell_words
from vitalframe.session import read_table

#: A letter is predicted from this many letters before it, word start included.
HISTORY = 5
#: Histories of the shared backoff counts, from long to short.
SHORTER_HISTORIES = (3, 1)
DISCOUNT = 0.75
#: Letters' worth of trust in the shared counts; a history that a class has seldom seen says little about the class.
PRIOR = 5.0
#: Log ratio from which a word counts as strong evidence. Below it, ratios mostly tell which languages a class has more of.
STRONG_RATIO = 2.0
FEATURES = ("log_ratio", "strong_ratio", "strong_total")


def _last(length: int) -> Column:
    """The last ``length`` letters of the packed history ``h``."""
    return F.col("h").bitwiseAND(F.lit((1 << (8 * length)) - 1))


def _count_expressions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed history and letter of all words of a slice, with the count in toxic and in ordinary texts."""
    for batch in slices(batches, "text"):
        letters, place, row, number = spell_words(batch.column("text"))
        toxic = batch.column("toxic").to_numpy().astype(np.int64)[row]
        words = int(number.max()) + 1 if len(number) else 0
        counts = np.bincount(2 * number + toxic, minlength=2 * words).reshape(-1, 2)
        word = np.cumsum(place == 0) - 1
        key, inverse = np.unique((earlier_letters(letters, place, HISTORY) << np.uint64(8)) | letters, return_inverse=True)
        both = [np.bincount(inverse, counts[word, c], len(key)).astype(np.int64) for c in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *map(pa.array, both)], names=["expression", "ordinary", "toxic"])


def expression_ratios(labelled: DataFrame) -> DataFrame:
    """Log ratio of the two models for every expression (letter after a history) of ``labelled`` (``text``, ``toxic``).

    Each class has its own counts for full histories and backs off to counts that both share: first those of both
    classes together, then continuation counts, in which a letter after a shorter history counts once for each longer
    history that it was seen in. So an expression that is rare in either class gets nearly the same probability from
    both. For an expression that was never seen, what is left is the ratio of the weights that the classes leave for
    backing off; it is returned with letter zero.

    Returns ``expression`` (packed bytes) and ``ratio``.
    """
    counted = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(_count_expressions, "expression long, ordinary long, toxic long")
    counts = saved(counted.groupBy("expression").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")), "expressions")
    letter = F.col("expression").bitwiseAND(F.lit(255))
    table = counts.select(F.shiftrightunsigned("expression", 8).alias("h"), letter.alias("c"), "ordinary", "toxic", (F.col("ordinary") + F.col("toxic")).alias("n"))

    lower, types = None, [table]
    for length in SHORTER_HISTORIES:
        types.append(types[-1].groupBy(_last(length).alias("h"), "c").agg(F.count(F.lit(1)).alias("n")))
    for length, level in zip([0, *reversed(SHORTER_HISTORIES)], reversed(types), strict=True):
        total = level.groupBy("h").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
        seen, share, left = level.join(total, "h"), (F.col("n") - DISCOUNT) / F.col("total"), DISCOUNT * F.col("kinds") / F.col("total")
        if lower is None:
            lower = seen.withColumn("p", share + left / 256)
        else:
            below = lower.select(F.col("h").alias("below"), "c", F.col("p").alias("q"))
            lower = seen.withColumn("below", _last(length)).join(below, ["below", "c"]).withColumn("p", share + left * F.col("q"))

    kinds = ("ordinary", "toxic")
    totals = table.groupBy("h").agg(*[e for k in kinds for e in (F.sum(k).alias(f"{k}_total"), F.count_if(F.col(k) > 0).alias(f"{k}_kinds"))])
    left_over = {k: (DISCOUNT * F.col(f"{k}_kinds") + PRIOR) / (F.col(f"{k}_total") + PRIOR) for k in kinds}
    own = {k: F.greatest(F.col(k) - DISCOUNT, F.lit(0.0)) / (F.col(f"{k}_total") + PRIOR) for k in kinds}
    chance = {k: own[k] + left_over[k] * F.col("p") for k in kinds}
    seen = lower.join(totals, "h").select(
        F.shiftleft("h", 8).bitwiseOR(F.col("c")).alias("expression"), F.log(chance["toxic"] / chance["ordinary"]).alias("ratio")
    )
    unseen = totals.select(F.shiftleft("h", 8).alias("expression"), F.log(left_over["toxic"] / left_over["ordinary"]).alias("ratio"))
    return seen.union(unseen)


def ratio_table(ratios: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All expressions in order, and the ratio of each."""
    found = ratios.select("expression", F.col("ratio").cast("float").alias("ratio")).toArrow()
    expressions = found.column("expression").to_numpy().view(np.uint64)
    order = np.argsort(expressions)
    return expressions[order], found.column("ratio").to_numpy()[order]


def look_up(table: tuple[np.ndarray, np.ndarray], expressions: np.ndarray) -> np.ndarray:
    """The ratio of each expression; NaN for those that ``table`` doesn't have."""
    known, ratios = table
    if not len(known):
        return np.full(len(expressions), np.nan, dtype=np.float32)
    at = np.minimum(np.searchsorted(known, expressions), len(known) - 1)
    return np.where(known[at] == expressions, ratios[at], np.float32(np.nan))


class ToxicityModel(NamedTuple):
    """Log ratios of the two language models by expression, and the logistic regression over ``FEATURES``."""

    table: Broadcast
    slopes: list[float]
    offset: float


def with_ratios(docs: DataFrame, table: Broadcast) -> DataFrame:
    """``docs`` (``text`` and any other columns) with the columns ``FEATURES`` after its own."""

    def ratios(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = table.value
        for batch in slices(batches, "text"):
            letters, place, row, number = spell_words(batch.column("text"))
            history = earlier_letters(letters, place, HISTORY)
            ratio = look_up(values, (history << np.uint64(8)) | letters)
            missing = np.flatnonzero(np.isnan(ratio))
            ratio[missing] = np.nan_to_num(look_up(values, history[missing] << np.uint64(8)))
            per_word = np.bincount(np.cumsum(place == 0) - 1, ratio, int(number.max()) + 1 if len(number) else 0)
            words = np.maximum(np.bincount(row, minlength=batch.num_rows), 1)
            total = np.bincount(row, per_word[number], batch.num_rows)
            strong = np.bincount(row, np.maximum(per_word - STRONG_RATIO, 0)[number], batch.num_rows)
            found = [pa.array(total / words), pa.array(strong / words), pa.array(np.log1p(strong))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, *FEATURES])

    return docs.mapInArrow(ratios, T.StructType([*docs.schema.fields, *[T.StructField(name, T.DoubleType()) for name in FEATURES]]))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the rows of ``docs`` (``doc_id``, ``text``) for which ``labels`` (``doc_id``, ``toxic``) has a label.

    A logistic regression turns the ratios of a text into a probability. It is fitted on the fifth of the labelled rows
    (by a hash of ``doc_id``) that the language models haven't seen; the models use all others. Rows with a null label or text are left
    out. If either class is missing, the score rises with the ratio and is 0.5 at zero.
    """
    # Labels grow with the corpus, so they are merged with it whatever their size.
    labelled = docs.select("doc_id", "text").join(labels.where("toxic is not null").select("doc_id", "toxic").hint("merge"), "doc_id")
    known = labelled.where("text is not null").select("doc_id", "text", (F.col("toxic") > 0).cast("int").alias("toxic"))
    known = known.withColumn("check", F.pmod(F.xxhash64("doc_id", F.lit("check")), F.lit(5)) == 0)
    table = docs.sparkSession.sparkContext.broadcast(ratio_table(expression_ratios(known.where("not check"))))

    checked = saved(with_ratios(known.where("check").select("toxic", "text"), table).drop("text"), "calibration")
    classes = checked.agg(F.min("toxic"), F.max("toxic")).first()
    if classes[0] != 0 or classes[1] != 1:
        return ToxicityModel(table, [1.0, 0.0, 0.0], 0.0)
    rows = checked.select(F.col("toxic").cast("double").alias("label"), array_to_vector(F.array(*FEATURES)).alias("features"))
    model = LogisticRegression(maxIter=50).fit(rows)
    return ToxicityModel(table, model.coefficients.toArray().tolist(), float(model.intercept))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the columns ``FEATURES`` and ``score`` (0 to 1) to ``docs``, which must not have columns of these names.

    ``log_ratio`` is the difference of a text's two log-likelihoods, divided by its number of words; ``strong_ratio``
    is the part of it by which single words exceed ``STRONG_RATIO``, and ``strong_total`` the logarithm of that part
    before the division. Null texts and texts without letters have ratio zero and get the score of that ratio.
    """
    logit = sum((slope * F.col(name) for slope, name in zip(model.slopes, FEATURES, strict=True)), F.lit(model.offset))
    return with_ratios(docs, model.table).withColumn("score", 1 / (1 + F.exp(-logit)))


def keep_ordinary(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose toxicity score is below ``threshold``; ``labels`` holds ``toxic`` for some ``doc_id``."""
    model = learn_toxicity(docs, labels)
    return put_back(score_toxicity(set_apart(docs), model).where(F.col("score") < threshold), docs.columns)


def score_toxicity_at(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document in ``folder``; documents with crc32(doc_id) divisible by 5 are never learnt from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_toxicity(docs.where(~held_out), read_table(spark, folder, "labels"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "log_ratio")
