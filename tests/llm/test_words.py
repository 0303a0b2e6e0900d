import tracemalloc

import numpy as np
import pyarrow as pa

from vitalframe.llm.words import HASHED_BYTES, split_words


def test_splitting_takes_little_more_room_than_the_words():
    text = "some words that fill a text " * 60_000
    texts = pa.array([text])
    split_words(texts)
    tracemalloc.start()
    split_words(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * len(text)


def test_a_word_has_the_same_hash_wherever_it_stands():
    long_word = "x" * (2 * HASHED_BYTES + 1)
    filler = "y " * HASHED_BYTES
    words = split_words(pa.array(["one two", f"{filler}{long_word} One", None, f"{long_word} two{filler}"]))
    first = words.first()
    one, two, long_one = words.hash[0], words.hash[1], words.hash[first[3]]
    assert words.hash[first[2] - 1] == one and words.hash[first[2] - 2] == long_one
    assert len(np.unique([one, two, long_one, words.hash[2]])) == 4
    assert (words.hash[2 : first[2] - 2] == words.hash[2]).all()
