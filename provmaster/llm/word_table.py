"""Tables of distinct words and their token ids, so each word is segmented once.

A tokenizer that never joins characters across white space gives a text the ids of its
words, one after the other. Real texts repeat their words, so a table of those seen makes
tokenizing a text a matter of splitting and looking up. A table lives in a Python worker
and serves all of its tasks; it is emptied at `most` words, and very long words are
segmented without being kept, so its memory is bounded. Neither changes any result.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

LONGEST_KEPT = 48


class WordTable(dict):
    """word -> value, computed by `segment` when a word is first looked up."""

    def __init__(self, segment, most: int):
        super().__init__()
        self.segment, self.most = segment, most

    def __missing__(self, word: str):
        value = self.segment(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.most:
                self.clear()
            self[word] = value
        return value


# Latin letters that lower-casing and composing leave alone: one run is one word to the
# tokenizer. Punctuation that no following mark composes with, and that starts no
# contraction, always parts from the letters before it.
_LETTERS = re.compile("[a-zß-öø-ÿ]+")
_LATIN = re.compile("[!-~À-ÖØ-ÿ]+")
_PUNCTUATION = ".,!?;:$%&*#|()"


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class _WordEncoder:
    """Ids of one white-space-free word, as little-endian 32-bit bytes.

    For tokenizers that lower-case, drop white space and part letters from punctuation.
    Plain words go straight to the merge model, without the costly set-up of a full
    encoding; all others take the tokenizer's own path.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.plain = WordTable(self._plain, 400_000)

    def _plain(self, word: str) -> bytes:
        if not word.isascii():
            word = "".join([self.letters[b] for b in word.encode()])
        return np.array([t.id for t in self.model.tokenize(word)], "<u4").tobytes()

    def __call__(self, word: str) -> bytes:
        if _LATIN.fullmatch(word):
            low = word.lower()
            core = low.rstrip(_PUNCTUATION)
            if _LETTERS.fullmatch(core):
                tail = low[len(core):]
                return self.plain[core] + (self._full(tail) if tail else b"")
        return self._full(word)

    @functools.lru_cache(maxsize=20_000)
    def _full(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()


@functools.lru_cache(maxsize=1)
def word_ids(path: str, most: int = 250_000) -> WordTable:
    """The worker's table of words and their ids for the tokenizer file at `path`."""
    table = WordTable(_WordEncoder(path), most)
    table[""] = b""
    return table


@functools.lru_cache(maxsize=1)
def marked_word_pieces(path: str, most: int = 500_000) -> WordTable:
    """The worker's table of marked words: text after a white-space marker -> (ids, text).

    Ids are little-endian 32-bit bytes; the text is what the ids decode to, marker
    included. Raises ValueError if a piece of the model reaches over a marker, since words
    could then not be segmented on their own.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(re.search("[^▁]▁", p) for p in pieces):
        raise ValueError("this model has pieces that cross a white-space marker")

    def segment(word: str) -> tuple[bytes, str]:
        ids = model.encode(word)
        return np.array(ids, "<i4").tobytes(), " " + model.decode(ids)

    table = WordTable(segment, most)
    table[""] = (np.array([model.piece_to_id("▁")], "<i4").tobytes(), " ")
    return table
