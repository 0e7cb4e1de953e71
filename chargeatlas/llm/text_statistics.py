"""Counts over one whole text that quality rules build on. Words end at ASCII white space."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

UPPER = bytes(range(65, 91))


class TextStatistics(NamedTuple):
    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # characters of #*$%&|<>
    n_dup_lines: int  # lines with a word that equal an earlier line
    n_repeat_words: int  # words in a window of three words that occurs again in the text
    n_lines: int  # lines with a word
    n_upper: int  # letters A-Z
    n_marks: int  # exclamation and question marks
    n_distinct: int  # distinct words


def _repeated_windows(ids: np.ndarray, distinct: int) -> int:
    """Words covered by three-word windows that are found twice or more."""
    if len(ids) < 4:
        return 0
    pairs = ids[:-1] * distinct + ids[1:]
    if distinct >= 1 << 21:
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * distinct + ids[2:]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    again = np.zeros(len(ids), bool)
    for rows in (order[1:][same], order[:-1][same]):
        for k in range(3):
            again[rows + k] = True
    return int(again.sum())


def text_statistics(text: str | None) -> TextStatistics:
    data = (text or "").encode("utf-8", "replace")
    count = lambda chars: len(data) - len(data.translate(None, chars))
    words = data.split()
    index: dict[bytes, int] = {}
    ids = np.array([index.setdefault(w, len(index)) for w in words], np.int64)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return TextStatistics(
        len(words), len(text or "") - count(b" \t\n\r\v\f"), count(b"#*$%&|<>"), len(lines) - len(set(lines)),
        _repeated_windows(ids, len(index)), len(lines), count(UPPER), count(b"!?"), len(index))
