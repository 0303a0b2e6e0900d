"""Packing of tokenised documents into training sequences under several capacities."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalframe.llm.storage import saved
from vitalframe.llm.tokens import text_encoder, tokenizer_file
from vitalframe.llm.words import slices
from vitalframe.session import read_table

SEQUENCE_TOKENS = 4096
#: Pieces that are packed together. At most the last sequence of each such group has room to spare.
GROUP_PIECES = 4096


class Capacity(NamedTuple):
    """What one sequence can hold, and how much each residual counts when a sequence is chosen.

    The attention cost of a piece is the square of its length, as pieces of a sequence don't attend to each other.
    The defaults for documents and attention bind only where they are set lower.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS**2
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS, special_as_text: bool = False) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``), end each document with ``end_id`` and cut it into pieces of ``size`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    A special token's string in a text becomes that token, unless ``special_as_text`` is set.
    Only documents of more than ``size`` tokens have several pieces. Null and empty texts give a piece of the end id
    alone. Repeated rows are separate documents; other columns are ignored.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, special_as_text)
        for batch in slices(batches, "text"):
            rows = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encoder.encode(text), np.uint32(end_id)).astype("<u4")
                rows += [(row, at // size, at, min(size, len(ids) - at), ids[at : at + size].tobytes()) for at in range(0, len(ids), size)]
            row, piece, start, length, ids = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece: long pieces first, each where the least room stays.

    The room that stays in a sequence is the weighted norm of its residual token, document and attention capacities,
    as shares of the whole. A piece that fits into no open sequence opens one.
    """
    whole = np.array(capacity[:3], dtype=float)
    needs = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1).astype(float)
    if len(needs) and (needs > whole).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    weights = np.array(capacity.weights) / whole
    room, names = np.zeros((0, 3)), np.zeros(0, dtype=np.int64)
    sequence, offset, used = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64), 0
    shortest = lengths.min(initial=0)
    for i in np.argsort(-lengths, kind="stable").tolist():
        left = room - needs[i]
        cost = np.where((left >= 0).all(axis=1), ((left * weights) ** 2).sum(axis=1), np.inf)
        best = int(cost.argmin()) if len(cost) else 0
        if not len(cost) or cost[best] == np.inf:
            best = len(room)
            room, names, used = np.vstack([room, whole]), np.append(names, used), used + 1
        sequence[i], offset[i] = names[best], capacity.tokens - room[best, 0]
        room[best] -= needs[i]
        if room[best, 0] < shortest or room[best, 1] < 1:
            room, names = np.delete(room, best, axis=0), np.delete(names, best)
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Give each row of ``pieces`` its ``sequence_id`` and the ``offset`` at which it stands there.

    ``length`` is the number of tokens and must fit into an empty sequence. The rows are dealt out evenly into groups of
    bounded size whatever they hold, and each group is packed by itself. All other columns are kept, except earlier ones
    named ``sequence_id`` and ``offset``. An empty table gives no rows.
    """
    pieces = saved(pieces.drop("sequence_id", "offset"), "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=(key[0] << 32) + sequence, offset=offset)

    return pieces.groupBy(F.pmod(F.monotonically_increasing_id(), F.lit(groups))).applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Tokenise and pack ``docs``: the token ids of each piece, and the sequence and offset at which they stand."""
    return pack_pieces(token_pieces(docs, tokenizer or tokenizer_file("word_bpe_49k.json"), end_id))


def pack_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in ``folder`` in sequences of 4096 tokens, with the CRC-32 of its packed ids."""
    packed = pack_documents(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
