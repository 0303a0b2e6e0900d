"""Token counts without tokenising: most pieces of a text are known to be one token, and only the rest is merged."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitalframe.llm.tokens import tokenizer_file
from vitalframe.llm.words import slices
from vitalframe.session import read_table

#: The longest input that the model reads at once, in tokens.
TOKEN_LIMIT = 512
#: Merged pieces that a process remembers, and the longest of them in characters.
REMEMBERED_PIECES, REMEMBERED_CHARS = 400_000, 64

# Where byte-level tokenizers cut a text before they merge anything.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Latin, Greek and Cyrillic. Further up, some letters are newer than the tokenizers library and it cuts there.
_SETTLED = regex.compile(r"[\x00-ԯ]*")
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in ``path``, without the limits on length that its file may set."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The strings of the vocabulary that are one piece of a text and that the merges turn into one token.

    A string can stand in the vocabulary without that, if no order of merges leads to it or if a text is cut inside it.
    Only byte-level tokenizers that leave the text as it is have such strings; for others the set is empty.
    """
    if tokenizer.normalizer is not None or json.loads(tokenizer.to_str())["pre_tokenizer"] != _BYTE_LEVEL:
        return frozenset()
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size(with_added_tokens=False))]
    strings = [s for s in strings if "�" not in s and _PIECES.findall(s) == [s]]
    encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1)


class TokenCounter:
    """Counts the tokens of texts, given the strings that are proven to be one token."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        self.tokenizer, self.whole = tokenizer, whole
        self.merged: dict[str, int] = {}
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def _lengths(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, text: str) -> list[str]:
        if _SETTLED.fullmatch(text):
            return _PIECES.findall(text)
        return [text[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def count(self, text: str) -> int:
        """Tokens of ``text``. Strings of special tokens count as the library takes them, so such texts are encoded whole."""
        if not self.whole or any(s in text for s in self.special):
            return self._lengths([text])[0]
        pieces = self._pieces(text)
        rest = [piece for piece in pieces if piece not in self.whole]
        new = list(set(rest).difference(self.merged))
        self.merged.update(zip(new, self._lengths(new), strict=True))
        total = len(pieces) - len(rest) + sum(map(self.merged.__getitem__, rest))
        if len(self.merged) > REMEMBERED_PIECES:
            self.merged.clear()
        for piece in new:
            if len(piece) > REMEMBERED_CHARS:
                self.merged.pop(piece, None)
        return total


#: The counters of this process by tokenizer file. They keep what they have merged from one task to the next.
_counters: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count the tokens of every text of ``docs`` (``doc_id``, ``text``) as the tokenizers library would with the file ``tokenizer``.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` (without added begin and end tokens) and ``over_limit``: whether
    there are more than ``limit``. The proof of which strings are one token is made once, before the job, and sent along;
    its size is bounded by the vocabulary. Null and empty texts have no tokens. Repeated rows are kept, an empty table
    gives no rows, and other columns are ignored, whatever their names.
    """
    whole = whole_tokens(load_tokenizer(tokenizer))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _counters:
            _counters[tokenizer] = TokenCounter(load_tokenizer(tokenizer), whole)
        counter = _counters[tokenizer]
        for batch in slices(batches, "text"):
            numbers = np.fromiter((counter.count(text) if text else 0 for text in batch.column("text").to_pylist()), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(numbers)], names=["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return texts.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def count_tokens_at(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token counts of all documents in ``folder``, and which are over 512 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
