"""Token ids of whole texts from a ``tokenizers`` file that marks word ends and drops white space.

The library encodes each distinct word once; a text's ids are its words' ids in order. Texts that the
short way can't treat exactly (characters beyond Latin Extended-A, which normalisation may change, and
special-token strings) go to the library whole.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np

from chargeatlas.llm.common import latin_classes

_BEYOND_LATIN = re.compile("[^\x00-ſ]")
#: White space to Python but not to the tokenizer; the start of a special token.
_SPECIAL = ("\x1c", "\x1d", "\x1e", "\x1f", "<|")


class WordTokens:
    """Encodes texts with the tokenizer in ``path``; keeps about ``room`` chunks' ids."""

    def __init__(self, path: str, room: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        plain = json.loads(self._library.to_str())
        plain["normalizer"] = None  # the short way gives it words in lower case, which normalisation leaves alone
        self._plain = Tokenizer.from_str(json.dumps(plain))
        self._ends_word = np.zeros(self._library.get_vocab_size(), bool)
        self._ends_word[[i for token, i in self._library.get_vocab().items() if token.endswith("</w>")]] = True
        letters, digits, space = latin_classes()
        self._words = re.compile(f"[{letters}]+|[{digits}]|'(?:s|t|re|ve|m|ll|d)|[^{space}{letters}{digits}]+").findall
        self._known: dict[str, bytes] = {}
        self._known_chunks: dict[str, bytes] = {}
        self._room = room

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text.isascii() and _BEYOND_LATIN.search(text) or any(x in text for x in _SPECIAL):
            return np.array(self._library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        chunks = text.lower().split()
        try:
            return b"".join(map(self._known_chunks.__getitem__, chunks))
        except KeyError:
            self._learn(chunks)
            return b"".join(map(self._known_chunks.__getitem__, chunks))

    def _learn(self, chunks: list[str]) -> None:
        """Splits new chunks into words, encodes the new words as one text and cuts its ids where a word ends."""
        distinct = set(chunks)
        if len(self._known_chunks) + len(distinct) > self._room:
            self._known_chunks, self._known = {}, {}
        split = {c: self._words(c) for c in distinct if c not in self._known_chunks}
        known = self._known
        new = [w for w in {w for words in split.values() for w in words} if w not in known]
        if new:
            ids = np.array(self._plain.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(self._ends_word[ids]) + 1)).tolist()
            if len(ends) != len(new):
                raise ValueError("the tokenizer doesn't end each word with a word-end token")
            packed, start = ids.tobytes(), 0
            for word, end in zip(new, ends):
                known[word] = packed[start:end]
                start = end
        for chunk, words in split.items():
            self._known_chunks[chunk] = known[words[0]] if len(words) == 1 else b"".join([known[w] for w in words])


@functools.lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """One encoder per Python worker and file."""
    return WordTokens(path)
