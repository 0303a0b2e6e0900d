import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vitalframe.llm.token_counts import TokenCounter, count_tokens, load_tokenizer, whole_tokens
from vitalframe.llm.tokens import tokenizer_file

BYTE_LEVEL = tokenizer_file("byte_bpe_50k.json")
# Made-up texts of characters at which tokenizers cut, among them letters newer than some libraries and a special token's string.
PARTS = st.sampled_from([" ", "  ", "\n", "\x1c", "\x85", "'", "'s", "it's", "we", " the", "é", "ß", "12", "²", ".", ",\"", "_", "日本", "😀", "՘", "࢏", "<|endoftext|>", "<|endof", "İ", "qzx"])


@pytest.fixture(scope="module")
def counter():
    tokenizer = load_tokenizer(BYTE_LEVEL)
    return TokenCounter(tokenizer, whole_tokens(tokenizer))


@settings(max_examples=500, deadline=None)
@given(text=st.lists(PARTS, max_size=12).map("".join))
def test_counts_are_those_of_the_library(counter, text):
    assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_character_is_cut_as_the_library_cuts(counter):
    for start in range(0, 0x3000, 16):
        text = "".join(f"a{chr(c)}1{chr(c)}. {chr(c)}" for c in range(start, start + 16))
        assert counter._pieces(text) == [text[a:b] for _, (a, b) in counter.tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def test_proven_strings_are_one_token(counter):
    assert 40_000 < len(counter.whole) < 50_257 and {" the", "the", "\n"} <= counter.whole
    assert not {"<|endoftext|>", "the cat"} & counter.whole


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_odd_rows(spark, name):
    tokenizer = load_tokenizer(tokenizer_file(name))
    texts = [None, "", "short Text", "short Text", "word " * 100_000, "x" * 5000, "a <|endoftext|> b", "日本語 text"]
    docs = spark.createDataFrame([(i if i else None, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int, n_bytes string")
    found = sorted(count_tokens(docs, tokenizer_file(name), limit=6).collect(), key=lambda r: r.doc_id or 0)
    lengths = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [tuple(r) for r in found] == [(i if i else None, len((t or "").encode()), n, n > 6) for i, (t, n) in enumerate(zip(texts, lengths, strict=True))]
    assert count_tokens(docs.limit(0), tokenizer_file(name)).count() == 0
