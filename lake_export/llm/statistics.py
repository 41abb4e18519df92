"""Per-document statistics of whole texts, measured in Arrow batches."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .texts import UPPER, slices

#: What ``measure`` counts, in this order.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct", "n_upper", "n_marks", "n_digits", "n_lines", "n_dup_line_words")
FIELDS = StructType([StructField(name, LongType()) for name in COUNTS])

SYMBOLS = b"#*$%&|<>"
BLANK_OR_INNER = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
DIGITS = b"0123456789"


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside a run of ``window`` words that occurs twice or more in the list."""
    runs = list(zip(*(words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    covered = end = 0
    for start, run in enumerate(runs):
        if counts[run] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def measure(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of one UTF-8 text; words are runs without ASCII white space.

    ``n_dup_lines`` and ``n_dup_line_words`` count lines that occurred before, and their words.
    """
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    distinct = set(lines)
    again = len(words) - sum(len(line.split()) for line in distinct) if len(distinct) < len(lines) else 0
    without = lambda chars: len(text) - len(text.translate(None, chars))
    return (len(words), len(text) - without(BLANK_OR_INNER), without(SYMBOLS), len(lines) - len(distinct),
            repeated_words(words), len(set(words)), without(UPPER.encode()), without(b"!?"), without(DIGITS), len(lines), again)


@F.arrow_udf(FIELDS)
def document_counts(text: pa.Array) -> pa.Array:
    """A struct of ``COUNTS`` for each text; a null text counts as empty."""
    rows = [measure(t) for texts in slices(text) for t in texts]
    columns = zip(*rows) if rows else [()] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(COUNTS))
