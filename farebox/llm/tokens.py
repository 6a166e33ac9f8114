"""Encoding texts with a public byte-level BPE tokenizer, on the executors."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: Id that closes every document.
END_ID = 2
VOCABULARY_FILE = "byte_bpe_50k.json"

# A single space between two other characters always starts a new token in a
# byte-level BPE, so the parts around it can be encoded one by one.
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def vocabulary_path(path: str | None = None) -> str:
    """The tokenizer file: ``path``, or the default one in ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


# Runs of Latin letters, of ASCII digits and signs, and single line breaks. Without
# an apostrophe, which may join a sign and letters, a new token starts at each.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_PARTS = re.compile(rf"[{_LETTERS}]+|[!-&(-@\[-`{{-~]+|\n(?!\s)")
_WORD = re.compile(rf" ?[{_LETTERS}]+")


class _Words(dict):
    """Token ids (little-endian, two bytes each) of words that follow ``before``."""

    def __init__(self, encode: Callable[[str], bytes], most: int, before: str, inner: _Words | None = None):
        super().__init__()
        self.encode, self.most, self.before, self.inner = encode, most, before, inner

    def __missing__(self, word: str) -> bytes:
        if self.inner is None:
            ids = self.encode(self.before + word)
        elif not word or word[0].isspace() or word[-1].isspace():
            raise ValueError("white space beside the space: not a boundary by itself")
        elif len(parts := _PARTS.findall(word)) > 1 and sum(map(len, parts)) == len(word):
            ids = self[parts[0]] + b"".join(map(self.inner.__getitem__, parts[1:]))
        else:
            ids = self.encode(self.before + word)
        if len(word) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Encodes whole texts exactly as the tokenizer does, remembering words.

    Natural text repeats its words, and the tokenizer spends nearly all its
    time on merging their letters. Each word is therefore encoded once and
    looked up afterwards; at most ``most_words`` are kept in memory.
    """

    def __init__(self, path: str, most_words: int = 500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError(f"{path}: ids must fit two bytes")
        # Texts with a special token's own text, which stands for that token, are encoded whole.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = _Words(self._encode, most_words, " ", _Words(self._encode, most_words // 4, ""))
        # How the vocabulary spells the space and each letter.
        letters = filter(_WORD.fullmatch, map(chr, range(ord("ɏ") + 1)))
        spell = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = str.maketrans({letter: spell(letter)[0][0] for letter in [" ", *letters]})

    def _encode(self, text: str) -> bytes:
        if _WORD.fullmatch(text):  # one unit for the tokenizer: merging its letters is all there is to do
            return array("H", [token.id for token in self.tokenizer.model.tokenize(text.translate(self.spelling))]).tobytes()
        return array("H", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of the text as little-endian 16-bit integers; null counts as empty."""
        if not text:
            return b""
        if any(special in text for special in self.special):
            return self._encode(text)
        first, *rest = text.split(" ")
        try:
            return self._encode(first) + b"".join(map(self.words.__getitem__, rest))
        except ValueError:
            first, *rest = _LONE_SPACE.split(text)
            return self._encode(first) + b"".join(self._encode(" " + part) for part in rest)


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """One encoder per Python worker, so that later tasks find the words of earlier ones."""
    return Encoder(path)


def as_uint32(ids: bytes) -> bytes:
    """The same ids as little-endian 32-bit integers."""
    return np.frombuffer(ids, "<u2").astype("<u4").tobytes()
