"""Rule-based text quality with compression bands.

Counts of words, symbols and repeats give the basic verdict.  Then zstandard
ratios (compressed size over size) are held against a band for the text's
length: below it the text repeats itself, above it the text is random or
encoded data.  The ratio is taken of the whole text and of fixed chunks, which
finds a bad stretch inside a text whose overall ratio is in order.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.texts import byte_words, per_text, table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
LEVEL = 3
CHUNK_BYTES = 2048
#: Share of the bytes that may lie in chunks outside the band of a chunk.
MAX_ODD_CHUNKS = 0.25
#: (shortest size in bytes, lowest ratio, highest ratio); short texts carry the
#: compressor's fixed cost, long ones find more to refer back to.
BANDS = ((0, 0.0, 9.0), (128, 0.33, 1.0), (256, 0.35, 0.88), (512, 0.35, 0.8), (1024, 0.33, 0.76),
         (2048, 0.31, 0.73), (4096, 0.28, 0.71), (8192, 0.25, 0.7), (32768, 0.2, 0.7))

FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
          "n_repeat_words": "long", "base_failed": "boolean", "ratio": "double",
          "odd_chunks": "double", "kept": "boolean"}


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL)


def repeated_words(words: list[bytes]) -> int:
    """Words covered by a 3-word window that occurs at least twice, first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def in_band(ratio: float, size: int) -> bool:
    low, high = next((low, high) for least, low, high in reversed(BANDS) if size >= least)
    return low <= ratio <= high


def assess(text: str) -> tuple:
    """The values of ``FIELDS`` for one text."""
    raw = text.encode()
    words = byte_words(text)
    seen: set[str] = set()
    dup = 0
    for line in text.split("\n"):
        if line in seen:
            dup += 1
        elif line.strip(" \t\n\v\f\r"):
            seen.add(line)
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    size = _compressor().compress
    ratio = len(size(raw)) / len(raw) if raw else 0.0
    chunks = [raw[i:i + CHUNK_BYTES] for i in range(0, len(raw), CHUNK_BYTES)]
    odd = sum(len(c) for c in chunks if not in_band(len(size(c)) / len(c), len(c))) / max(1, len(raw))
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            dup, repeats, failed, ratio, odd,
            not failed and in_band(ratio, len(raw)) and odd <= MAX_ODD_CHUNKS)


def quality(text: Column) -> Column:
    """Struct of ``FIELDS`` for a text column.

    Null and empty texts have no words and fail.  Each row is judged alone, so
    repeated rows and other columns make no difference.
    """
    return per_text(assess, FIELDS)(text)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text passes, with all their columns."""
    return docs.filter(quality(F.col(text_col))["kept"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts, ratios and verdict of every document."""
    docs = table(spark, tables_dir, "documents")
    return docs.select("doc_id", quality(F.col("text")).alias("q")).select("doc_id", "q.*")
