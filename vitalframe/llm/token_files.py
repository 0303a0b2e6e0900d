"""Token ids of a corpus as flat binary files that can be mapped into memory."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import accumulate
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalframe.llm.storage import open_store
from vitalframe.llm.tokens import text_encoder, tokenizer_file
from vitalframe.llm.words import SLICE_BYTES, slices
from vitalframe.session import read_table, work_dir

#: Stands for a missing document id in the binary files.
NO_ID = -(1 << 63)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, special_as_text: bool = False) -> None:
    """Write the ids of every text of ``docs`` (``doc_id``, ``text``) to ``folder``, in ascending ``doc_id`` order.

    Each shard is a range of documents in three files: ``.ids`` holds unsigned 16-bit ids, or 32-bit ids if the
    vocabulary needs them, ``.ends`` the 64-bit offset in ids at which each document ends, and ``.docs`` the 64-bit
    document ids. ``shards.json`` lists the shards with the number of ids before each, from prefix sums. Shards have new
    names in every attempt and only those of finished tasks are listed, so a repeated task does no harm.

    A special token's string in a text becomes that token, unless ``special_as_text`` is set.
    Every document ends with ``end_id``; null and empty texts have nothing else. Documents without an id come first,
    repeated ids stay separate documents, other columns are ignored, and an empty table gives no ids. ``folder`` is a
    path or URI that every executor can write to; ``tokenizer`` is a file that each of them can read.
    """
    spark = docs.sparkSession
    store, path = open_store(folder)
    store.create_dir(path)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (store, path) = text_encoder(tokenizer, special_as_text), open_store(folder)
        part = TaskContext.get().partitionId()
        name, sizes, keys = f"{part:06d}-{uuid4().hex}", [], []
        kind = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in slices(batches, "text"):
                ids = [np.append(encoder.encode(text), np.uint32(end_id)) for text in batch.column("text").to_pylist()]
                out.write(np.concatenate(ids).astype(kind).tobytes())
                sizes.append(np.fromiter(map(len, ids), dtype="<i8", count=len(ids)))
                keys.append(batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy())
        if sizes:
            ends = np.cumsum(np.concatenate(sizes), dtype="<i8")
            for suffix, values in (("ends", ends), ("docs", np.concatenate(keys))):
                with store.open_output_stream(f"{path}/{name}.{suffix}") as out:
                    out.write(values.astype("<i8").tobytes())
            yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "kind": [kind], "documents": [len(ends)], "ids": [int(ends[-1])]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(write, "part long, name string, kind string, documents long, ids long").collect()
    shards = sorted((r.asDict() for r in written), key=lambda shard: shard["part"])
    for shard, before in zip(shards, accumulate((s["ids"] for s in shards), initial=0), strict=False):
        shard["before"] = before
    with store.open_output_stream(f"{path}/shards.json") as out:
        out.write(json.dumps(shards).encode())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in ``folder`` as ``write_token_files`` left them.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the end id) and ``ids``, the
    document's ids as little-endian unsigned 32-bit integers.
    """
    store, path = open_store(folder)
    with store.open_input_stream(f"{path}/shards.json") as source:
        shards = json.loads(source.read())

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            shard = shards[number]
            with store.open_input_file(f"{path}/{shard['name']}.ends") as ends_file, store.open_input_file(f"{path}/{shard['name']}.docs") as docs_file:
                ends = np.frombuffer(ends_file.read_buffer(), dtype="<i8")
                keys = np.frombuffer(docs_file.read_buffer(), dtype="<i8")
            starts = np.concatenate([[0], ends[:-1]])
            width = np.dtype(shard["kind"]).itemsize
            with store.open_input_file(f"{path}/{shard['name']}.ids") as ids_file:
                at = 0
                while at < len(ends):
                    to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES // 4, side="right")))
                    ids_file.seek(int(starts[at]) * width)
                    ids = np.frombuffer(ids_file.read_buffer(int(ends[to - 1] - starts[at]) * width), dtype=shard["kind"]).astype("<u4")
                    cuts = ((np.append(starts[at:to], ends[to - 1]) - starts[at]) * 4).astype(np.int32)
                    column = pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[at:to], mask=keys[at:to] == NO_ID), pa.array(starts[at:to] + shard["before"]), pa.array(ends[at:to] - starts[at:to]), column],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )
                    at = to

    return spark.range(0, len(shards), 1, max(1, len(shards))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def write_and_read_tokens_at(spark: SparkSession, folder: str) -> DataFrame:
    """Write the byte-level ids of all documents in ``folder`` to binary files and list the documents from those files."""
    out = work_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), out, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
