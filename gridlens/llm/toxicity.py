"""Toxicity of texts by a weighted lexicon.

Texts are folded first: letters that look like Latin ones and digits that
stand for letters become those letters.  An Aho-Corasick automaton then finds
all lexicon entries (word beginnings, so inflected forms count too) in one
pass.  Hits inside an exception phrase do not count.  The weights found,
divided by the text's length, give the score.

The lexicon is learned from labelled documents: word beginnings that occur in
toxic texts far more often than chance allows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.texts import per_text, table

#: Characters that look like, or are written for, the Latin letters below them.
LOOKALIKES = "аеорсухіјѕԁһкмтвнαορνικτυ013457@$"
LETTERS = "aeopcyxijsdhkmtbhaopviktuoieastas"
INVISIBLE = "­​‌‍⁠﻿"
BREAKS = "\t\n\v\f\r !\"#%&'()*+,-./:;<=>?[\\]^_`{|}~…“”‘’«»–—¿¡"
_FOLD = {**dict(zip(map(ord, LOOKALIKES), LETTERS, strict=True)), **{ord(c): None for c in INVISIBLE},
         **{ord(c): " " for c in BREAKS}, **{0xFF41 + i: chr(97 + i) for i in range(26)}}

#: Phrases in which an entry is meant in an innocent sense.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "pond scum", "stupid simple")

#: Labelled documents the lexicon is learned from, at most; taken in hash order of their ids.
SAMPLE_DOCS = 12_000
MAX_ENTRIES = 1000
PREFIX_LENGTHS = range(3, 10)
#: Log-likelihood ratio an entry must reach; chance alone gives far less among millions of words.
MIN_EVIDENCE = 26.0


def fold(text: str) -> str:
    """Lower case with look-alikes replaced and words parted by spaces."""
    return f" {text.lower().translate(_FOLD)} "


def word_beginnings(text: str) -> tuple:
    """Distinct beginnings of the folded words, and a signature that near copies share."""
    words = set(fold(text).split())
    low = sorted(hash_word(w) for w in words)[:3]
    return "\n".join({w[:n] for w in words for n in PREFIX_LENGTHS if len(w) >= n}), sum(low)


def hash_word(word: str) -> int:
    import xxhash
    return xxhash.xxh32_intdigest(word)


@dataclass(frozen=True)
class Lexicon:
    """Entries with their weights, and the two numbers that turn a density into a probability."""

    entries: tuple[tuple[str, float], ...]
    bias: float
    slope: float
    exceptions: tuple[str, ...] = EXCEPTIONS

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-self.bias - self.slope * density(text, self)))


@lru_cache(maxsize=4)
def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in lexicon.entries:
        found.add_word(f" {entry}", (len(entry) + 1, weight))
    for phrase in lexicon.exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
    if len(found):
        found.make_automaton()
    return found


def density(text: str, lexicon: Lexicon) -> float:
    """log(1 + weight per thousand words); texts under 50 words count as 50."""
    found, folded = _automaton(lexicon), fold(text)
    if not len(found):
        return 0.0
    hits = [(end + 1 - size, end, weight) for end, (size, weight) in found.iter(folded)]
    innocent = [(a, b) for a, b, w in hits if not w]
    total = sum(w for a, b, w in hits if w and not any(x <= a and b <= y for x, y in innocent))
    return math.log1p(1000 * total / max(50, folded.count(" "))) if total else 0.0


def _calibrated(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Ridge-penalised logistic regression of y on x, by Newton's method."""
    a, b = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ b))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(2), a.T @ (y - p) - 0.1 * b)
        b += step
        if abs(step).max() < 1e-8:
            break
    return float(b[0]), float(b[1])


def learn_lexicon(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS,
                  max_entries: int = MAX_ENTRIES) -> Lexicon:
    """Lexicon from (doc_id, text, toxic) rows; rows without a label are left out.

    Near copies count once, or the words of one much-copied text would look like
    evidence.  Without toxic or without clean rows the lexicon is empty.
    """
    sample = (labelled.filter(F.col("toxic").isNotNull()).select("doc_id", "text", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))
    parts = per_text(word_beginnings, {"terms": "string", "signature": "long"})(F.col("text"))
    docs = (sample.select("toxic", parts.alias("p"))
            .groupBy("p.signature").agg(F.max_by("p.terms", "toxic").alias("terms"), F.max("toxic").alias("toxic"))
            .persist())
    n = docs.agg(F.count("*").alias("all"), F.sum("toxic").alias("toxic")).first()
    if not n["toxic"] or n["toxic"] == n["all"]:
        docs.unpersist()
        return Lexicon((), -3.0, 0.0)
    rate = n["toxic"] / n["all"]
    t, c = F.col("t"), F.col("c")
    part = lambda k, share: F.when(k > 0, k * F.log(k / (t + c) / share)).otherwise(0.0)
    rows = (docs.select("toxic", F.explode(F.split("terms", "\n")).alias("term")).filter("term != ''")
            .groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
            .filter(t / (t + c) > max(0.5, rate))
            .withColumn("evidence", 2 * (part(t, rate) + part(c, 1 - rate)))
            .filter(F.col("evidence") >= MIN_EVIDENCE)
            .orderBy(F.desc("evidence"), F.desc(F.length("term")), "term").limit(10 * max_entries).collect())
    docs.unpersist()
    chosen: dict[str, float] = {}
    for r in rows:  # the strongest form of a stem stands for its longer and shorter ones
        if len(chosen) < max_entries and not any(r.term.startswith(x) or x.startswith(r.term) for x in chosen):
            chosen[r.term] = math.log((r.t + 0.5) / (n["toxic"] + 1)) - math.log((r.c + 0.5) / (n["all"] - n["toxic"] + 1))
    draft = Lexicon(tuple(chosen.items()), 0.0, 1.0)
    xy = sample.select("toxic", per_text(lambda text: (density(text, draft),), {"x": "double"})(F.col("text"))["x"]
                       .alias("x")).toPandas()
    return Lexicon(draft.entries, *_calibrated(xy.x.to_numpy(float), xy.toxic.to_numpy(float)))


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score from 0 to 1; null and empty texts get the score of a text without hits."""
    return per_text(lambda t: (lexicon.score(t),), {"score": "double"})(text)["score"]


def in_fold(id_col: str, folds: int) -> Column:
    """Whether a row belongs to the held-out fold, by the CRC-32 of its id as text (null: '')."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds == 0


def lexicon_of(spark: SparkSession, tables_dir: str) -> Lexicon:
    """Lexicon learned from the labelled documents outside the held-out fifth."""
    labels = (table(spark, tables_dir, "labels").filter("toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).filter(~in_fold("doc_id", 5))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS))
    return learn_lexicon(table(spark, tables_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    score = toxicity(F.col("text"), lexicon_of(spark, tables_dir)).alias("score")
    scored = table(spark, tables_dir, "documents").select("doc_id", score)
    return scored.select("doc_id", in_fold("doc_id", 5).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_civil(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """The rows scored under one half, with all their columns."""
    return docs.filter(toxicity(F.col(text_col), lexicon) < 0.5)
