"""Token ids of texts by the tokenizers library, encoding each distinct piece of text once."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Pieces whose ids a process remembers; beyond that it starts anew.
REMEMBERED_PIECES = 400_000

# Without the dotted capital I, whose small form is two characters.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_PLAIN = re.compile(rf"[\n -~×÷{_LETTERS}]*")
# Byte-level and word-end vocabularies both cut a plain text at each of these borders before they merge anything.
_PIECES = re.compile(rf" ?[{_LETTERS}]+|'[{_LETTERS}]+| ?[0-9]+| ?[^ \n0-9{_LETTERS}]+|[ \n]+(?![^ \n])|[ \n]+")
_PIECES_WITHOUT_SPACE = re.compile(rf"[{_LETTERS}]+|'[{_LETTERS}]+|[0-9]+|[^ \n0-9{_LETTERS}]+")
#: The character that stands for each byte in byte-level vocabularies: itself if it can be printed, or else one from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARS = {b: b if b in _PRINTED else 0x100 + sum(x not in _PRINTED for x in range(b)) for b in range(256)}


class TextEncoder:
    """Encodes texts with a tokenizer file, as the library does.

    A special token's string in a text becomes that token, or ordinary text with ``special_as_text``. Texts of Latin
    letters, ASCII and plain spaces are cut at borders that the tokenizer keeps anyway, and each distinct piece is encoded
    once. Any other text is encoded whole, as are those with a special token. The ids are the same either way.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.special = [] if special_as_text else [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.lower = normalizer is not None and normalizer.normalize_str("A") == "a"
        shown = "".join(part for part, _ in splitter.pre_tokenize_str(" é")) if splitter else ""
        #: Whether a word can go to the merges at once, as the characters of its bytes.
        self.byte_level = shown in ("Ġ" + "Ã©", "Ã©")
        self.pieces = _PIECES_WITHOUT_SPACE if shown == "Ã©" else _PIECES

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_piece(self, piece: str) -> bytes:
        if self.byte_level and piece.lstrip(" ").isalpha():
            merged = self.tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(_BYTE_CHARS))
            return np.array([token.id for token in merged], dtype="<u4").tobytes()
        return self._encode([piece])[0]

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; none for a null text."""
        if not text:
            return np.zeros(0, dtype="<u4")
        if not _PLAIN.fullmatch(text) or any(s in text for s in self.special):
            return np.frombuffer(self._encode([text])[0], dtype="<u4")
        pieces = self.pieces.findall(text.lower() if self.lower else text)
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        for piece in set(pieces):
            if piece not in self.known:
                self.known[piece] = self._encode_piece(piece)
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), dtype="<u4")


@lru_cache(maxsize=4)
def text_encoder(path: str, special_as_text: bool = False) -> TextEncoder:
    """The process's encoder for a tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path, special_as_text)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
