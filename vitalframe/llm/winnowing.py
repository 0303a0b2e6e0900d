"""Winnowed fingerprints: a few hashes of each text that any long enough copy shares."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm.words import mix, rightmost_minima, slices
from vitalframe.session import read_table

GRAM_CHARS = 8
WINDOW_GRAMS = 16
#: Place in the order of documents without an id.
NO_ID = -(1 << 63)
_BASE = 0x9E3779B97F4A7C15


def winnow(text: str | None, gram: int = GRAM_CHARS, window: int = WINDOW_GRAMS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (32 bits) of the chosen ``gram``-character pieces of ``text``, and where they stand.

    Every ``window`` consecutive pieces give their smallest hash, of equal ones the rightmost. So two texts share a hash
    wherever they share ``gram + window - 1`` characters. A shorter text has one window; one of fewer than ``gram``
    characters is a single piece; a null or empty text has no hashes.
    """
    chars = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    if not len(chars):
        return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
    gram = min(gram, len(chars))
    count = len(chars) - gram + 1
    rolled = np.zeros(count, dtype=np.uint64)
    for i in range(gram):
        rolled = rolled * np.uint64(_BASE) + chars[i : i + count] + np.uint64(1)
    hashes = mix(rolled)
    places = rightmost_minima(hashes, min(window, count))
    places = places[np.diff(places, prepend=-1) != 0]
    return (hashes[places] >> np.uint64(32)).astype(np.uint32), places


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct hashes of two fingerprints that both have; 1 if neither has any."""
    one, two = set(a.tolist()), set(b.tolist())
    return len(one & two) / len(one | two) if one or two else 1.0


def digest(hashes: np.ndarray, places: np.ndarray) -> str:
    """A short name for a fingerprint: equal for equal hashes at equal places."""
    return hashlib.sha256(hashes.astype("<u4").tobytes() + places.astype("<i8").tobytes()).hexdigest()


def fingerprint_documents(docs: DataFrame, gram: int = GRAM_CHARS, window: int = WINDOW_GRAMS) -> DataFrame:
    """The winnowed fingerprint of every row of ``docs`` (``doc_id``, ``text``) as ``hashes`` and ``places``.

    Null and empty texts have none. Repeated rows are kept; other columns are ignored.
    """

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = [winnow(text, gram, window) for text in batch.column("text").to_pylist()]
            columns = [pa.array([p[i].tolist() for p in prints], pa.list_(pa.int64())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "hashes", "places"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, hashes array<long>, places array<long>")


def with_next_document(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (``doc_id``, ``text``) in descending ``doc_id`` order within each ``stretch``, each stretch followed by the next row.

    The ids are cut into stretches at percentiles. The last document of a stretch needs the first one of the stretch
    below, so that row is sent to both; the very last one needs the very first. These extra rows have ``follows`` true
    and come last. Documents without an id count as having the lowest one. All rows of a stretch lie in one partition,
    in order.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"), "doc_id", "text")
    shares = [i / parts for i in range(1, parts)] or [1.0]
    cuts, top = keyed.agg(F.percentile_approx("key", shares, 10_000), F.max("key")).first()
    borders = sorted(set(cuts or []) - {top})
    own = F.size(F.filter(F.array(*map(F.lit, borders)).cast("array<long>"), lambda border: border < F.col("key")))
    first = F.when(F.col("key") == top, F.lit(0)).when(F.col("key").isin(borders), F.col("own") + 1)
    stretches = F.array(F.struct(F.col("own").alias("stretch"), F.lit(False).alias("follows")), F.struct(first.alias("stretch"), F.lit(True).alias("follows")))
    dealt = keyed.withColumn("own", own).select("key", "doc_id", "text", F.inline(stretches)).where("stretch is not null")
    return dealt.repartitionByRange(parts, "stretch").sortWithinPartitions("stretch", "follows", F.desc("key"), "text").select("stretch", "follows", "doc_id", "text")


def compare_with_edited_text(docs: DataFrame) -> DataFrame:
    """Compare the fingerprint of each document with that of an edited copy and of the next document.

    The edited copy has the last third of its characters replaced by as many from the start of the next document, in
    descending ``doc_id`` order; after the last document comes the first. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` (digests), ``near_edited`` and ``near_next`` (0 to 1).
    Null texts count as empty. Of documents with the same id, the one with the smaller text comes first. A single document
    is its own next one. Other columns are ignored.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in slices(batches, "text"):
            rows = []
            for stretch, follows, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = text or ""
                hashes, places = winnow(text)
                if last is not None and last[0] == stretch:
                    _, key, before, own, own_places = last
                    cut = len(before) // 3
                    edited = before[: len(before) - cut] + text[:cut]
                    new, new_places = winnow(edited)
                    rows.append((key, len(before), hashlib.sha256(edited.encode()).hexdigest(), digest(own, own_places), digest(new, new_places), likeness(own, new), likeness(own, hashes)))
                last = None if follows else (stretch, doc_id, text, hashes, places)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return with_next_document(docs).mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def compare_with_edited_text_at(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents in ``folder``, of their edited copies, and how alike they are."""
    return compare_with_edited_text(read_table(spark, folder, "documents"))
