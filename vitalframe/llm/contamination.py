"""Passages of benchmark items that stand verbatim in training documents, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalframe.llm.storage import put_back, saved, set_apart
from vitalframe.llm.words import Words, mix, slices, split_words
from vitalframe.session import read_table

WINDOW_WORDS = 10
#: Benchmark text that is sent to the executors at once; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 4 << 20

_FOUND = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("longest_match", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("matches", T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start_word", "words", "item_word")] + [T.StructField("item_id", T.StringType())]))),
    T.StructField("hit_bits", T.BinaryType()),
]
_MATCHES = pa.list_(pa.struct([("start_word", pa.int64()), ("words", pa.int64()), ("item_word", pa.int64()), ("item_id", pa.string())]))


def _sort_keys(ids: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort alike."""
    return np.ascontiguousarray(ids.astype(">u4")).view(f"S{4 * ids.shape[1]}").ravel()


def _bounds(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, right: bool) -> np.ndarray:
    """First place from ``low`` to ``high`` whose value isn't smaller than ``wanted``, or with ``right`` is larger, for each row.

    ``values`` is called with places and row numbers, and grows with the place inside each row's range.
    """
    low, high = low.copy(), high.copy()
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) >> 1
        found = values(middle, open_)
        smaller = found <= wanted[open_] if right else found < wanted[open_]
        low[open_[smaller]] = middle[smaller] + 1
        high[open_[~smaller]] = middle[~smaller]
    return low


class ItemSuffixes:
    """The suffixes of all items of one benchmark block, as numbers of words in the block's own vocabulary.

    Runs of 1, 2, 4 and more words are numbered in order as well. So the longest match of a text is found in a few binary
    searches, however often its words repeat.
    """

    def __init__(self, item_ids: list[str], texts: list[str | None], window: int):
        words = split_words(pa.array(texts, pa.string()))
        self.window, self.item_ids, self.first = window, item_ids, words.first()
        self.vocabulary, ids = np.unique(words.hash, return_inverse=True)
        # A zero after each item keeps runs from going on in the next one.
        self.item = np.repeat(np.arange(len(item_ids)), np.diff(self.first) + 1)
        self.ids = np.zeros(len(self.item), dtype=np.int64)
        self.ids[np.arange(len(ids)) + words.row] = ids + 1
        self.runs, self.numbers = [self.ids.astype(np.uint32)], []
        for level in range(int(np.diff(self.first).max(initial=0)).bit_length()):
            pairs = self._pairs(self.runs[-1], 1 << level)
            self.numbers.append(np.unique(pairs))
            self.runs.append((np.searchsorted(self.numbers[-1], pairs) + 1).astype(np.uint32))
        self.order = np.argsort(self.runs[-1], kind="stable")
        self._list_windows(words)

    @staticmethod
    def _pairs(runs: np.ndarray, shift: int) -> np.ndarray:
        """The number of each run and of the one right after it, in one integer."""
        after = np.zeros(len(runs), dtype=np.uint64)
        after[:-shift] = runs[shift:]
        return runs.astype(np.uint64) << np.uint64(32) | after

    def _list_windows(self, words: Words) -> None:
        """Find the distinct windows, and number the sets of items that hold the same ones."""
        ends, starts = self.first[1:][words.row], self.first[:-1][words.row]
        size = np.minimum(self.window, ends - starts)
        begins = np.flatnonzero(ends - np.arange(len(size)) >= size)
        size, item = size[begins], words.row[begins]
        # What follows a short item's words counts as zero, or as the largest number to find the end of its range.
        padded = np.concatenate([self.runs[0], np.zeros(self.window, dtype=np.uint32)])
        grid = np.lib.stride_tricks.sliding_window_view(padded, self.window)[begins + item]
        beyond = np.arange(self.window) >= size[:, None]
        grid[beyond] = 0
        self.low, first, of = np.unique(_sort_keys(grid), return_index=True, return_inverse=True)
        self.high, self.size, self.holder = _sort_keys(np.where(beyond[first], np.uint32(0xFFFFFFFF), grid[first])), size[first], item[first]
        held = np.unique(of.astype(np.int64) << 32 | item) if len(of) else np.zeros(0, dtype=np.int64)
        of, item = held >> 32, held & 0xFFFFFFFF
        bounds = np.flatnonzero(np.diff(of, prepend=-1))
        marks = np.add.reduceat(mix(item.astype(np.uint64) + np.uint64(1)), bounds) if len(bounds) else np.zeros(0, dtype=np.uint64)
        _, chosen, self.group = np.unique(marks, return_index=True, return_inverse=True)
        bounds = np.append(bounds, len(of))
        self.groups = [item[bounds[i] : bounds[i + 1]] for i in chosen.tolist()]

    def longest(self, ids: np.ndarray, length: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words of the longest run from each of ``starts`` that an item has too, and one place of it in the items.

        ``length`` says how many words of ``ids`` may belong to a run from each place on.
        """
        runs = [np.where(length > 0, ids, 0).astype(np.uint32)]
        for level, numbers in enumerate(self.numbers[:-1]):
            pairs = self._pairs(runs[-1], 1 << level)
            place = np.minimum(np.searchsorted(numbers, pairs), len(numbers) - 1)
            runs.append(np.where((numbers[place] == pairs) & (length >= 2 << level), place + 1, 0).astype(np.uint32))
        low, high, size = np.zeros_like(starts), np.full_like(starts, len(self.order)), np.zeros_like(starts)
        for level in range(len(runs) - 1, -1, -1):
            going = np.flatnonzero(length[starts] >= size + (1 << level))
            going = going[runs[level][starts[going] + size[going]] > 0]
            wanted = runs[level][starts[going] + size[going]]

            def following(places: np.ndarray, rows: np.ndarray, level: int = level, going: np.ndarray = going) -> np.ndarray:
                return self.runs[level][np.minimum(self.order[places] + size[going[rows]], len(self.ids) - 1)]

            begin = _bounds(following, low[going], high[going], wanted, right=False)
            end = _bounds(following, begin, high[going], wanted, right=True)
            found = begin < end
            going = going[found]
            low[going], high[going] = begin[found], end[found]
            size[going] += 1 << level
        return size, self.order[low]

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hit words; rows with the sets of items that they match; and the longest match from each place where a window begins.

        A match is its place in ``words``, its length, its item and its place there.
        """
        hit = np.zeros(len(words.row) + 1, dtype=np.int64)
        if not len(self.low) or not len(words.row):
            return hit[:-1] > 0, np.zeros((2, 0), dtype=np.int64), np.zeros((4, 0), dtype=np.int64)
        place = np.minimum(np.searchsorted(self.vocabulary, words.hash), len(self.vocabulary) - 1)
        ids = np.where(self.vocabulary[place] == words.hash, place + 1, 0)
        # A suffix ends with its document, or at a word that no item has.
        stops = np.flatnonzero(np.concatenate([(ids == 0) | (np.diff(words.row, prepend=-1) > 0), [True]]))
        after = stops[np.searchsorted(stops, np.arange(len(ids)), side="right")]
        length = np.where(ids == 0, 0, after - np.arange(len(ids)))
        suffixes = np.flatnonzero(length >= self.size.min())
        padded = np.concatenate([ids, np.zeros(self.window, dtype=np.int64)])
        grid = padded[suffixes[:, None] + np.arange(self.window)]
        keys = _sort_keys(np.where(np.arange(self.window) < length[suffixes][:, None], grid, 0))
        order = np.argsort(keys, kind="stable")
        suffix_array, keys = suffixes[order], keys[order]
        low, high = np.searchsorted(keys, self.low, side="left"), np.searchsorted(keys, self.high, side="right")
        count = high - low
        query = np.repeat(np.arange(len(count)), count)
        found = suffix_array[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)]
        if not len(found):
            return hit[:-1] > 0, np.zeros((2, 0), dtype=np.int64), np.zeros((4, 0), dtype=np.int64)
        np.add.at(hit, found, 1)
        np.add.at(hit, found + self.size[query], -1)
        sets = np.unique(words.row[found] << 32 | self.group[query])
        # The longest window from each place comes last and is kept.
        order = np.lexsort((self.size[query], found))
        order = order[np.diff(found[order], append=-1) != 0]
        found, query = found[order], query[order]
        full, at = self.longest(ids, length, found)
        whole = full < self.window
        full, item = np.where(whole, self.size[query], full), np.where(whole, self.holder[query], self.item[at])
        item_word = np.where(whole, 0, at - item - self.first[item])
        return np.cumsum(hit[:-1]) > 0, np.stack([sets >> 32, sets & 0xFFFFFFFF]), np.stack([found, full, item, item_word])


def _longest_of_each_stretch(matches: list[tuple[int, int, int, str]], hit: np.ndarray) -> list[dict]:
    """Of the matches inside each stretch of hit words, the longest, and of equal ones the first."""
    stretches = np.cumsum(np.diff(hit.astype(np.int8), prepend=0) > 0)
    best: dict[int, tuple] = {}
    for start, size, item_word, item_id in matches:
        stretch = int(stretches[start])
        best[stretch] = min(best.get(stretch, (0,)), (-size, start, item_id, item_word))
    return [{"start_word": start, "words": -size, "item_word": item_word, "item_id": item_id} for _, (size, start, item_id, item_word) in sorted(best.items())]


def _search_block(suffixes: Callable[[], ItemSuffixes], first: bool) -> Callable:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = suffixes()
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            bounds = words.first()
            hit, (rows, sets), (found, full, item, item_word) = tests.search(words)
            items: list[set[str]] = [set() for _ in range(batch.num_rows)]
            matches: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
            # Inside a run of hit words, a match that only goes on from the one before can't be the longest.
            new = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(full, prepend=0) >= 0)) if len(found) else found
            if not first:
                items = [set(x) for x in batch.column("items").to_pylist()]
                matches = [[(m["start_word"], m["words"], m["item_word"], m["item_id"]) for m in row] for row in batch.column("matches").to_pylist()]
                earlier = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(batch.column("hit_bits").to_pylist(), np.diff(bounds).tolist(), strict=True)]
                hit = hit | np.concatenate(earlier).astype(bool)
            for row, group in zip(rows.tolist(), sets.tolist(), strict=True):
                items[row].update(tests.item_ids[i] for i in tests.groups[group].tolist())
            row = words.row[found[new]]
            for r, *match, i in zip(*(c.tolist() for c in (row, found[new] - bounds[row], full[new], item_word[new], item[new])), strict=True):
                matches[r].append((*match, tests.item_ids[i]))
            best = [_longest_of_each_stretch(m, hit[a:b]) if m else [] for m, a, b in zip(matches, bounds, bounds[1:], strict=False)]
            longest = [max((m["words"] for m in row), default=0) for row in best]
            total = np.concatenate([[0], np.cumsum(hit)])
            kept = [c for c in range(batch.num_columns) if first or batch.schema.names[c] not in {f.name for f in _FOUND}]
            bits = [np.packbits(hit[a:b]).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
            columns = [pa.array(np.diff(bounds)), pa.array(total[bounds[1:]] - total[bounds[:-1]]), pa.array(longest, pa.int64()), pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(best, _MATCHES), pa.array(bits, pa.binary())]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *columns], names=[*[batch.schema.names[c] for c in kept], *[f.name for f in _FOUND]])

    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Search every suffix of every benchmark item (``item_id``, ``text``) in suffix arrays over ``docs``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z as a-z. Each task builds suffix arrays
    over the words of its own documents, a slice at a time, and finds the range of suffixes that begin with the
    next ``window`` words of a test suffix by binary search; equal ones are searched once. The full length of a match is
    found among the sorted suffixes of the items. An item of fewer words is searched whole. The benchmark reaches the tasks
    in blocks of bounded size, one narrow pass over the documents for each, so neither side is shuffled. The result of a
    pass is saved before the next, so a task holds one block at a time.

    Adds to all columns of ``docs``: ``n_words``, ``n_hit`` (words inside a matching window), ``longest_match`` (in
    words), ``items`` (sorted ids of matching items, as text) and ``matches``, the longest match in each stretch of hit words:
    its first word, length, item and first word there. Columns of ``docs`` with these names are replaced. Null
    or empty texts have no words and match nothing; items without words or without an id are skipped; repeated items
    count once.
    """
    names = [f.name for f in _FOUND]
    docs = docs.drop(*names)
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // block_bytes)
    schema = T.StructType([*docs.schema.fields, *_FOUND])
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        tests = docs.sparkSession.sparkContext.broadcast(([r["item_id"] for r in rows], [r["text"] for r in rows]))
        docs = docs.mapInArrow(_search_block(lambda t=tests: ItemSuffixes(*t.value, window), block == 0), schema)
        if block + 1 < blocks:
            docs = saved(docs, "searched-documents")
    return docs.drop("hit_bits")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` that hold no window of any benchmark item."""
    return put_back(find_benchmark_passages(set_apart(docs), benchmark).where("n_hit = 0"), docs.columns)


def find_benchmark_passages_at(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items that stand in each document of ``folder``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )
