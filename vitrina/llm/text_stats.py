"""Counts that tell prose from junk, taken from whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina.llm.words import Words

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\v\f\r"
#: Words in the windows that count as repeated.
WINDOW = 5

#: Counts in the order in which ``counts_of`` gives them.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_distinct")


def repeated_words(words: Words) -> int:
    """Words in 5-word windows that stand in the text twice or more, the first time included."""
    if len(words.words) <= WINDOW:
        return 0
    windows = words.digests(WINDOW)
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words.words), bool)
    for shift in range(WINDOW):
        covered[shift:shift + len(windows)] |= again
    return int(covered.sum())


def counts_of(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = Words(text)
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return (len(words.words),
            len(text) - sum(map(text.count, WHITE)),
            sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(words),
            sum(map(str.isupper, words.joined.decode().split(" "))),
            text.count("!") + text.count("?"),
            len(set(words.words)))


def text_counts(text: Column | str) -> Column:
    """A struct of counts of a text column; all are 0 for null and empty texts.

    n_words (between ASCII white space), word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words, n_upper (words in
    capitals), n_marks (exclamation and question marks), n_distinct (different words).
    """
    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def counts(texts: pa.Array) -> pa.Array:
        rows = np.array([counts_of(t.as_py()) for t in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], names=list(COUNTS))

    return counts(text)
