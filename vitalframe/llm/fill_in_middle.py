"""Fill-in-the-middle training texts: a document's middle is moved to its end, so that a model learns to write it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm.words import byte_table, slices, text_bytes
from vitalframe.session import read_table

#: Bytes of text that share one entry of the tree.
BLOCK_BYTES = 1024

_LETTERS = byte_table((0x41, 0x5A), (0x61, 0x7A))
#: Every byte but the second and later ones of a character.
_CHAR_STARTS = byte_table((0x00, 0x7F), (0xC0, 0xFF))


class Markers(NamedTuple):
    """Strings before the prefix, the suffix and the middle. None may begin with the end of another or of itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class TextCounts:
    """Units and characters of a text in blocks of fixed size, summed in a Fenwick tree.

    A unit is a run of the letters A to Z in either case, or any other single character. Entry ``i`` of the tree holds
    the sums of the blocks before ``i``, as many as its lowest set bit says.
    """

    def __init__(self, data: np.ndarray):
        letters = _LETTERS[data]
        self.chars = _CHAR_STARTS[data]
        self.units = self.chars.copy()
        self.units[1:] &= ~(letters[1:] & letters[:-1])
        blocks = np.arange(0, len(data), BLOCK_BYTES)
        self.tree = [(0, 0)]
        if len(blocks):
            self.tree += zip(np.add.reduceat(self.units, blocks, dtype=int).tolist(), np.add.reduceat(self.chars, blocks, dtype=int).tolist(), strict=True)
        self.total = sum(units for units, _ in self.tree)
        for i in range(1, len(self.tree)):
            above = i + (i & -i)
            if above < len(self.tree):
                self.tree[above] = (self.tree[above][0] + self.tree[i][0], self.tree[above][1] + self.tree[i][1])

    def end_of(self, units: int) -> tuple[int, int]:
        """Bytes and characters that the first ``units`` units take."""
        block, chars = 0, 0
        step = 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if block + step < len(self.tree) and self.tree[block + step][0] <= units:
                block += step
                units -= self.tree[block][0]
                chars += self.tree[block][1]
        start = block * BLOCK_BYTES
        inside = np.flatnonzero(self.units[start : start + BLOCK_BYTES])
        end = start + int(inside[units]) if units < len(inside) else len(self.chars)
        return end, chars + int(self.chars[start:end].sum())


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20, markers: Markers = Markers()) -> DataFrame:
    """Cut the texts of ``docs`` (``doc_id``, ``text``) at two places between units and move the part between them to the end.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. Of each hundred
    documents, about ``moved_percent`` are changed, and of these ``suffix_first_percent`` have form ``spm`` (suffix,
    prefix, middle) and the others ``psm``. The rest has form ``plain``, the text itself and no character counts; so do
    empty texts and those that hold a marker. Cuts and forms depend on seed and id alone, so a repeated task gives the same
    rows, and so do repeated ids with equal texts. A null text counts as empty, a missing id as an empty one. An empty
    table gives no rows; other columns are ignored, whatever their names.
    """

    def moved(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [m.encode() for m in markers]
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            rows = []
            for i, (form, one, two) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("form", "one", "two")), strict=True)):
                text = data[offsets[i] : offsets[i + 1]]
                counts, whole = TextCounts(text), text.tobytes()
                if form == "plain":
                    rows.append((counts.total, None, None, whole))
                    continue
                first, second = sorted((one % (counts.total + 1), two % (counts.total + 1)))
                (start, before), (end, until) = counts.end_of(first), counts.end_of(second)
                prefix, suffix = marks[0] + whole[:start], marks[1] + whole[end:]
                parts = (prefix, suffix) if form == "psm" else (suffix, prefix)
                rows.append((counts.total, before, until - before, b"".join((*parts, marks[2], whole[start:end]))))
            n, prefix_chars, middle_chars, output = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), batch.column("form"), pa.array(prefix_chars, pa.int64()), pa.array(middle_chars, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    one, two, three, four = _draws(F.col("doc_id"), seed)
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | (three % 100 >= moved_percent)
    for marker in markers:
        plain |= F.contains(text, F.lit(marker))
    form = F.when(plain, "plain").when(four % 100 < suffix_first_percent, "spm").otherwise("psm")
    drawn = docs.select(F.col("doc_id").cast("long"), text.alias("text"), form.alias("form"), one.alias("one"), two.alias("two"))
    return drawn.mapInArrow(moved, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), start, -1)

    p, s, m = markers
    middle = F.substring_index(output, m, -1)
    return (
        F.when(form == "psm", F.concat(between(p, s), middle, between(s, m)))
        .when(form == "spm", F.concat(between(p, m), middle, between(s, p)))
        .otherwise(output)
    )


def fill_in_middle_at(spark: SparkSession, folder: str) -> DataFrame:
    """Forms and cuts of all documents in ``folder``, with digests of the training texts and of the texts restored from them."""
    moved = fill_in_middle(read_table(spark, folder, "documents"))
    restored = original_text(F.col("output"), F.col("form"))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
