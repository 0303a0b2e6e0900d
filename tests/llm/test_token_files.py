import numpy as np
from tokenizers import Tokenizer

from vitalframe.llm.packing import Capacity, best_fit, pack_documents, pack_pieces
from vitalframe.llm.token_files import read_token_files, write_token_files
from vitalframe.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, start string, piece int"


def test_files_hold_every_document_in_order(spark, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = [(9, "last", "x", 1), (3, None, "x", 1), (None, "no id", None, 1), (4, "", "x", 1), (5, "twice", "x", 1), (5, "twice", "x", 1), (1, "long text " * 20_000, "x", 1), (8, "made up: a <|endoftext|> b", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    write_token_files(docs, str(tmp_path / "out"), path, end_id=0)
    found = sorted(read_token_files(spark, str(tmp_path / "out")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, 1, 3, 4, 5, 5, 8, 9]
    tokenizer, start = Tokenizer.from_file(path), 0
    texts = {r[0]: r[1] or "" for r in rows}
    for r in found:
        want = [*tokenizer.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 0]
        assert (r["start"], r["n_tokens"]) == (start, len(want)) and np.frombuffer(r["ids"], "<u4").tolist() == want
        start += len(want)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    write_token_files(docs, str(tmp_path / "out"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    assert read_token_files(spark, str(tmp_path / "out")).count() == 0
    assert pack_documents(docs).count() == 0


def test_every_piece_has_its_place(spark):
    rows = [(1, "word " * 9000, "x", 1), (2, None, "x", 1), (3, "", None, 1), (3, "", None, 1), (None, "short text", "x", 1)]
    packed = pack_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r["doc_id"]), r["piece"], r["start"], r["length"]) for r in packed) == [
        ("1", 0, 0, 4096), ("1", 1, 4096, 4096), ("1", 2, 8192, 809), ("2", 0, 0, 1), ("3", 0, 0, 1), ("3", 0, 0, 1), ("None", 0, 0, 3)
    ]
    _gapless([(r["sequence_id"], r["offset"], r["length"]) for r in packed], 4096)
    assert len({r["sequence_id"] for r in packed}) == 3


def test_sequences_hold_the_tokens_of_every_text(spark):
    texts = {1: "word " * 5000, 2: "short text", 3: "another one"}
    packed = pack_documents(spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)).collect()
    tokenizer, ids = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")), {i: [] for i in texts}
    for r in sorted(packed, key=lambda r: r["start"]):
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        assert len(r["ids"]) == 4 * r["length"]
    assert ids == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}


def _gapless(places, size):
    ends = {}
    for sequence, offset, length in sorted(places):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
        assert ends[sequence] <= size


def test_all_capacities_hold(spark):
    lengths = np.random.default_rng(2).integers(1, 100, 500)
    capacity = Capacity(tokens=100, documents=3, attention=6000)
    sequence, offset = best_fit(lengths[lengths <= 77], capacity)
    lengths = lengths[lengths <= 77]
    _gapless(zip(sequence.tolist(), offset.tolist(), lengths.tolist(), strict=True), 100)
    assert np.bincount(sequence).max() <= 3 and np.bincount(sequence, lengths**2).max() <= 6000
    pieces = spark.range(9000).selectExpr("id", "1 + id % 50 length", "'old' offset", "id % 2 packing_group")
    packed = pack_pieces(pieces, Capacity(tokens=64)).toPandas()
    assert sorted(packed.columns) == ["id", "length", "offset", "packing_group", "sequence_id"] and len(packed) == 9000
    _gapless(packed[["sequence_id", "offset", "length"]].itertuples(index=False), 64)
