"""SimHash fingerprints of texts and groups of texts whose fingerprints are close."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm.components import connected_components
from vitalframe.llm.storage import saved
from vitalframe.llm.words import whole_groups
from vitalframe.session import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fingerprints that share a key are compared in one task up to this number; larger groups are cut into parts.
GROUP_ROWS = 4096


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the lower-cased (A-Z) word shingles of ``text``; zero if it has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in spans), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a long."""

    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py(), shingle) for t in texts), pa.int64())

    return F.arrow_udf(hashed, "long")(text)


def _block_masks(max_distance: int) -> list[int]:
    """Masks of which at least one covers only equal bits of any two values within ``max_distance`` bits.

    The 64 bits are cut into ``max_distance + 3`` blocks. So many differing bits touch at most ``max_distance``
    of them, which leaves three equal blocks; there is a mask for every choice of three.
    """
    cuts = np.linspace(0, 64, max_distance + 4).round().astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:], strict=False)]
    return [a | b | c for a, b, c in combinations(blocks, 3)]


def close_pairs(group: np.ndarray, values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Pairs of row numbers that connect all rows of a group which differ by ``max_distance`` bits or fewer.

    ``group`` is sorted. Rows are compared with the next one, the one after, and so on; a pair is kept only where
    it connects rows that weren't connected yet, so there are fewer pairs than rows.
    """
    pairs: list[tuple[int, int]] = []
    root = np.arange(len(values))
    at, lag = np.arange(len(values)), 1
    while True:
        at = at[at < len(values) - lag]
        at = at[group[at] == group[at + lag]]
        if not len(at):
            return pairs
        apart = at[root[at] != root[at + lag]]
        near = apart[np.bitwise_count(values[apart] ^ values[apart + lag]) <= max_distance]
        for i in near.tolist():
            a, b = i, i + lag
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                pairs.append((i, i + lag))
        while len(near) and not np.array_equal(root, root[root]):
            root = root[root]
        lag += 1


def link_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect all values of ``fingerprint`` within ``max_distance`` bits of each other.

    ``fingerprints`` holds each value once. Values that share a block key meet in one group. A group of more than
    ``GROUP_ROWS`` values is cut into parts and every two parts meet, so that no task holds a whole large group and
    no pair is lost. Here and below, tables that grow with the corpus are merged, never sent whole through the driver.
    """
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m))) for i, m in enumerate(_block_masks(max_distance))]
    keyed = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / GROUP_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    met = (
        keyed.join(shared.hint("merge"), "key")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "fingerprint")
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key"]):
            values = table.column("fingerprint").to_numpy()
            pairs = np.array(close_pairs(table.column("key").to_numpy(), values.view(np.uint64), max_distance), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(values[pairs[:, 0]]), pa.array(values[pairs[:, 1]])], names=["a", "b"])

    return met.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")


def _row_key() -> Column:
    """Hash of a row's ``doc_id`` and text."""
    return F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))))


def _grouped(docs: DataFrame, shingle: int, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``row_key`` and ``fingerprint`` of each row, and the ``component_id`` and the ``kept`` row of each fingerprint."""
    prints = saved(docs.select("doc_id", _row_key().alias("row_key"), fingerprint(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    # Rows without an id come last.
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), "distinct-fingerprints")
    labels = connected_components(link_fingerprints(distinct.select("fingerprint"), max_distance))
    named = saved(
        distinct.join(labels.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left")
        .select("fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")),
        "labelled-fingerprints",
    )
    smallest = named.groupBy("label").agg(F.min("first").alias("kept"))
    groups = named.join(smallest.hint("merge"), "label").select("fingerprint", F.col("kept.doc_id").alias("component_id"), "kept")
    return prints, saved(groups, "fingerprint-groups")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint every document and group those that are linked through close fingerprints.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest ``doc_id`` of the group, with a row
    for each row of ``docs``. Null and blank texts have fingerprint zero and are linked like any other. Rows without a
    ``doc_id`` take part; a group in which no row has one gets a null ``component_id``. Other columns of ``docs`` are
    ignored. An empty table gives no rows.
    """
    prints, groups = _grouped(docs, shingle, max_distance)
    return prints.join(groups.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Rows of ``docs`` without near duplicates: one row of each group stays, of the smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text, so another text with the same id is judged by itself. Of rows that repeat
    both, one stays. A row without a ``doc_id`` stays only if no row of its group has one.
    """
    _, groups = _grouped(docs, shingle, max_distance)
    kept = groups.select(F.col("kept.row_key").alias("key")).distinct()
    rows = docs.select(_row_key().alias("key"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.join(kept.hint("merge"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def near_duplicate_groups_at(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of every document in ``folder``, with the fingerprint as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
