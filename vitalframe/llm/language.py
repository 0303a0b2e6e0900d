"""Language of texts from a linear-chain conditional random field over their words."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm.words import ALPHABETIC, earlier_letters, mix, slices, spell_words, split_words
from vitalframe.session import read_table

#: Documents of each language that the model is fitted on, at most about; chosen by a hash of the id.
DOCUMENTS_PER_LANGUAGE = 250
#: Weights are found by a hash of the feature in a table of this many rows.
SLOTS = 1 << 18
EPOCHS = 30
UNKNOWN = "und"
_BLOCK = 64


class Features(NamedTuple):
    """Features of the distinct words of some texts, and where the words stand.

    ``slot`` has the weight row of every feature, ``word`` the distinct word that it belongs to; ``row`` and ``number`` have
    the text and the distinct word of each word in reading order.
    """

    slot: np.ndarray
    word: np.ndarray
    row: np.ndarray
    number: np.ndarray


def word_features(texts: pa.Array) -> Features:
    """N-grams of 2 to 4 letters, which are affixes where they hold a word's start or end, and the word itself."""
    letters, place, row, number = spell_words(texts)
    word = np.cumsum(place == 0) - 1
    grams = (earlier_letters(letters, place, 3) << np.uint64(8)) | letters
    kinds = [mix((grams & np.uint64((1 << 8 * n) - 1)) | np.uint64(n << 40)) for n in (2, 3, 4)]
    spelt = mix(letters + np.uint64(256) * place.astype(np.uint64))
    lexicon = mix(np.add.reduceat(spelt, np.flatnonzero(place == 0))) if len(letters) else spelt
    slot = np.concatenate([*kinds, lexicon]) & np.uint64(SLOTS - 1)
    return Features(slot.astype(np.int64), np.concatenate([word, word, word, np.arange(len(lexicon))]), row, number)


def word_scores(features: Features, weights: np.ndarray) -> np.ndarray:
    """Sum of each distinct word's feature weights, a column for each language."""
    count = int(features.word.max()) + 1 if len(features.word) else 0
    return np.stack([np.bincount(features.word, weights[features.slot, k], count) for k in range(weights.shape[1])], axis=1)


def forward_backward(scores: np.ndarray, row: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language for each word, and expected moves between languages.

    ``scores`` are the words' log potentials in reading order, ``row`` their texts, ``moves`` the potentials of going from one
    language to the next. Texts are cut into blocks of words. The product of a block's matrices carries messages across it,
    so all blocks are worked on at once and the result is still exact.
    """
    size, kinds = scores.shape
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)) + 1e-30
    begins = np.flatnonzero(np.diff(row, prepend=-1))
    within = np.arange(size) - np.repeat(begins, np.diff(begins, append=size))
    starts = np.flatnonzero(within % _BLOCK == 0)
    order = np.argsort(-np.diff(starts, append=size), kind="stable")
    lengths, starts = np.diff(starts, append=size)[order], starts[order]
    count = np.searchsorted(-lengths, -np.arange(_BLOCK), side="left")  # blocks longer than i words
    whole = np.tile(np.eye(kinds), (len(starts), 1, 1))
    for i in range(_BLOCK):
        n = count[i]
        whole[:n] = (whole[:n] @ moves) * potentials[starts[:n] + i][:, None, :]
        whole[:n] /= whole[:n].sum(axis=(1, 2), keepdims=True)

    into, back = np.full((len(starts), kinds), 1 / kinds), np.ones((len(starts), kinds))
    rank = np.argsort(order)  # of blocks in reading order
    number = within[starts[rank]] // _BLOCK
    by_number = np.argsort(number, kind="stable")
    bounds = np.searchsorted(number[by_number], np.arange(number.max(initial=0) + 2))
    for j in range(1, len(bounds) - 1):
        here = by_number[bounds[j] : bounds[j + 1]]
        message = (into[rank[here - 1]][:, None, :] @ whole[rank[here - 1]])[:, 0]
        into[rank[here]] = message / message.sum(axis=1, keepdims=True)
    for j in range(len(bounds) - 2, 0, -1):
        here = by_number[bounds[j] : bounds[j + 1]]
        message = (whole[rank[here]] @ back[rank[here]][:, :, None])[:, :, 0]
        back[rank[here - 1]] = message / message.sum(axis=1, keepdims=True)

    before, ahead = np.empty((size, kinds)), np.empty((size, kinds))
    for i in range(_BLOCK):
        n = count[i]
        before[starts[:n] + i] = into[:n]
        into[:n] = (into[:n] @ moves) * potentials[starts[:n] + i]
        into[:n] /= into[:n].sum(axis=1, keepdims=True)
    for i in range(_BLOCK - 1, -1, -1):
        n = count[i]
        ahead[starts[:n] + i] = potentials[starts[:n] + i] * back[:n]
        back[:n] = ahead[starts[:n] + i] @ moves.T
        back[:n] /= back[:n].sum(axis=1, keepdims=True)
    both = (before @ moves) * ahead
    total = both.sum(axis=1, keepdims=True)
    return both / total, moves * ((before / total).T @ ahead)


def fit(texts: pa.Array, labels: np.ndarray, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and move potentials that make each text's label likely for all its words."""
    features = word_features(texts)
    weights, moves = np.zeros((SLOTS, kinds)), np.zeros((kinds, kinds))
    past_weights, past_moves = np.full((SLOTS, kinds), 1e-8), np.full((kinds, kinds), 1e-8)
    label = labels[features.row]
    if not len(label):
        return weights, np.exp(moves)
    seen = np.zeros((kinds, kinds))
    np.add.at(seen, (label, label), 1)
    for _ in range(EPOCHS):
        likely, expected = forward_backward(word_scores(features, weights)[features.number], features.row, np.exp(moves))
        wrong = -likely
        wrong[np.arange(len(label)), label] += 1
        words = int(features.word.max()) + 1
        per_word = np.stack([np.bincount(features.number, wrong[:, k], words) for k in range(kinds)], axis=1)
        step = np.stack([np.bincount(features.slot, per_word[features.word, k], SLOTS) for k in range(kinds)], axis=1) - 0.01 * weights
        past_weights += step**2
        weights += 0.3 * step / np.sqrt(past_weights)
        step = (seen - expected) / len(label) - 0.01 * moves
        past_moves += step**2
        moves += 0.1 * step / np.sqrt(past_moves)
    return weights, np.exp(moves)


class LanguageModel(NamedTuple):
    """The languages, and their feature weights and move potentials (None if nothing was learnt)."""

    langs: list[str]
    fitted: Broadcast


def learn_languages(labelled: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``).

    The model is fitted in one task on about ``documents_per_language`` whole documents of each language; rows without a
    text or language are left out.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    langs = sorted(counts)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    chosen = F.lit(False)
    for lang in langs:
        chosen = chosen | ((F.col("lang") == lang) & (chance < documents_per_language / counts[lang]))

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("lang", pa.string())])).combine_chunks()
        texts = table.column("text").combine_chunks() if table.num_rows else pa.array([], pa.string())
        model = fit(texts, np.searchsorted(langs, table.column("lang").to_pylist()), len(langs))
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps((model[0].astype(np.float32), model[1]))]})

    model = None
    if langs:
        sample = known.where(chosen).select("text", "lang").repartition(1).sortWithinPartitions("lang", "text")
        model = pickle.loads(sample.mapInArrow(train, "model binary").first()[0])
    return LanguageModel(langs, labelled.sparkSession.sparkContext.broadcast(model))


def word_languages(texts: pa.Array, fitted: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The text of each word in reading order, and the probability of each language for it."""
    weights, moves = fitted
    features = word_features(texts)
    return features.row, forward_backward(word_scores(features, weights)[features.number], features.row, moves)[0]


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Stretches of words in one language in every row of ``docs`` (``doc_id``, ``text``).

    Every word gets its most likely language, given its spelling and the languages around it. Returns ``doc_id``,
    ``start_char`` and ``end_char`` (from the first word's first character to after the last word's last), ``n_words``,
    ``lang`` and ``score``, the mean probability of that language. Texts without letters have no stretches, nor has any
    text if nothing was learnt. Repeated rows are kept and other columns ignored.
    """
    langs, shared = model

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), ALPHABETIC)
            if shared.value is None or not len(words.row):
                continue
            row, likely = word_languages(batch.column("text"), shared.value)
            best = likely.argmax(axis=1)
            first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(best, prepend=-1) != 0))
            count = np.diff(first, append=len(row))
            # Bytes that go on with a character don't count.
            chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            before = chars[words.offsets[row[first]]]
            start, end = chars[words.start[first]] - before, chars[words.end[first + count - 1]] - before
            score = np.add.reduceat(likely.max(axis=1), first) / count
            columns = [batch.column("doc_id").take(pa.array(row[first])), start, end, count, [langs[k] for k in best[first].tolist()], score]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["doc_id", "start_char", "end_char", "n_words", "lang", "score"])

    schema = "doc_id long, start_char long, end_char long, n_words long, lang string, score double"
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    return lettered.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, schema)


def label_languages(docs: DataFrame, labelled: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> DataFrame:
    """Language of every row of ``docs`` (``doc_id``, ``text``), learnt from ``labelled`` as in ``learn_languages``.

    A text's language is the one with the largest expected share of words, by the same probabilities as in ``label_words``.

    Returns ``doc_id``, ``lang_pred`` and ``score``, that share. Texts that are null or have no letter get ``und`` and 0, as
    does every text if nothing was learnt. Repeated rows are kept and other columns ignored.
    """
    langs, shared = learn_languages(labelled, documents_per_language)

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            best, share = np.zeros(batch.num_rows, dtype=np.int64), np.zeros(batch.num_rows)
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False) & (shared.value is not None)
            if lettered.any():
                row, likely = word_languages(batch.column("text"), shared.value)
                sums = np.stack([np.bincount(row, likely[:, k], batch.num_rows) for k in range(len(langs))], axis=1)
                best, share = sums.argmax(axis=1), sums.max(axis=1) / np.maximum(sums.sum(axis=1), 1e-9)
            names = [langs[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), lettered.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names), pa.array(np.where(lettered, np.minimum(share, 1), 0.0))], names=["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), "text", lettered.alias("lettered")).mapInArrow(label, "doc_id long, lang_pred string, score double")


def label_languages_at(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document in ``folder``; documents whose crc32(doc_id) leaves 2 when divided by 4 are never learnt from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = label_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
