"""Words of many texts at once, as NumPy arrays over the texts' UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, so that memory doesn't grow with the Arrow batch.
SLICE_BYTES = 2 << 20
#: Words are hashed in stretches of at most this many bytes, or one word. Running sums take many times the room of the text.
HASHED_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Letters, digits and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: As above, without digits.
ALPHABETIC = byte_table((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

#: Bytes that stand before and after the letters of a word.
_START, _END = 1, 2

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[0x41:0x5B] += 32


class Words(NamedTuple):
    """Words in reading order: byte range in ``data``, index of the text, and a 64-bit hash."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray

    def first(self) -> np.ndarray:
        """Index of each text's first word, with the number of words at the end."""
        return np.searchsorted(self.row, np.arange(len(self.offsets)))

    def text(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _hashed(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each word, which doesn't depend on its place: a difference of two running sums, moved back to the start."""
    hashes, i = np.zeros(len(start), dtype=np.uint64), 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + HASHED_BYTES, side="right")))
        stretch, opens, closes = data[start[i] : end[j - 1]], start[i:j] - start[i], end[i:j] - start[i]
        up, down = _powers(max(HASHED_BYTES, 1 << (len(stretch) - 1).bit_length()))
        total = np.zeros(len(stretch) + 1, dtype=np.uint64)
        np.cumsum((_LOWER[stretch] + np.uint64(1)) * up[: len(stretch)], out=total[1:])
        hashes[i:j] = (total[closes] - total[opens]) * down[opens]
        i = j
    return mix(hashes)


def rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Place of the smallest hash in every ``window`` consecutive ones, and of equal ones the rightmost; 32 bits count."""
    count = len(hashes)
    # The hash above the distance from the right end: the smallest value is the rightmost smallest hash.
    keys = (hashes & np.uint64(0xFFFFFFFF << 32)) | np.arange(count - 1, -1, -1, dtype=np.uint64)
    width = 1
    while 2 * width <= window:
        keys, width = np.minimum(keys[:-width], keys[width:]), 2 * width
    if width < window:
        keys = np.minimum(keys[: width - window], keys[window - width :])
    return count - 1 - (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's offset with the total at the end; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(offsets) == 0:
        offsets = np.zeros(1, dtype=np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = ALPHANUMERIC) -> Words:
    """Runs of ``word_bytes`` in each text. Hashes treat A-Z as a-z and nothing else as equal."""
    data, offsets = text_bytes(texts)
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, offsets, start, end, np.searchsorted(offsets, start, side="right") - 1, _hashed(data, start, end))


def spell_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct word of a slice: its letters in a row of bytes, with their word; then each word's row and number."""
    words = split_words(texts, ALPHABETIC)
    _, first, number = np.unique(words.hash, return_index=True, return_inverse=True)
    size = words.end[first] - words.start[first]
    word = np.repeat(np.arange(len(first)), size + 1)
    place = np.arange(len(word)) - np.repeat(np.cumsum(size + 1) - size - 1, size + 1)
    source = np.repeat(words.start[first], size + 1) + place
    letters = np.where(place == size[word], _END, words.data[np.minimum(source, len(words.data) - 1)]) if len(word) else np.zeros(0, np.int64)
    letters = np.where((letters >= 0x41) & (letters <= 0x5A), letters + 32, letters)
    return letters.astype(np.uint64), place, words.row, number if len(first) else np.zeros(0, np.int64)


def earlier_letters(letters: np.ndarray, place: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` bytes before each letter, packed in one number; bytes before the word's start are zero."""
    packed = np.zeros(len(letters), dtype=np.uint64)
    for back in range(1, count + 1):
        earlier = np.concatenate([np.full(min(back, len(letters)), 0, np.uint64), letters[:-back]])
        byte = np.where(place >= back, earlier, np.where(place == back - 1, _START, 0)).astype(np.uint64)
        packed |= byte << np.uint64(8 * (back - 1))
    return packed


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``size`` bytes at most, or one row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = text_bytes(batch.column(column))[1][1:]
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of sorted rows, cut only where one of ``keys`` changes."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        if rest.num_rows == 0:
            continue
        differs = np.zeros(rest.num_rows, dtype=bool)
        for key in keys:
            values = rest.column(key).to_numpy()
            differs |= values != values[-1]
        cut = int(np.flatnonzero(differs)[-1]) + 1 if differs.any() else 0
        if cut:
            yield rest.slice(0, cut)
            rest = rest.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest
