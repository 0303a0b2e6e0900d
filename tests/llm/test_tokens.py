from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vitalframe.llm.tokens import text_encoder, tokenizer_file

# Made-up texts of characters at which tokenizers cut, alone and in words.
PARTS = st.sampled_from([" ", "  ", "\n", "'", "'s", "'ll", "it's", "we", "é", "ß", "ñandú", "12", "3", ".", ",\"", "-", "_", "×", "é", " ", "\t", "日本", "😀", "<|endoftext|>", "İ", "²", "\x1c", "ΑΣ"])


@cache
def _library(name, special_as_text):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(text=st.lists(PARTS, max_size=12).map("".join))
def test_pieces_give_the_same_ids_as_the_whole_text(name, special_as_text, text):
    assert text_encoder(tokenizer_file(name), special_as_text).encode(text).tolist() == _library(name, special_as_text).encode(text, add_special_tokens=False).ids


def test_null_is_empty():
    assert len(text_encoder(tokenizer_file("byte_bpe_50k.json")).encode(None)) == 0
