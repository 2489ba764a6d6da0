"""Search for credentials in texts.

An Aho-Corasick automaton finds the few keywords that credentials start with;
only there is the kind's regular expression tried, anchored at the hit.  Bare
hexadecimal keys have no keyword: one character in every 24 is looked at, as
any run of that length must cover one, and the run is measured around it.
Access tokens that end in a checksum count only if it is right, which tells
them from look-alikes.
"""

from __future__ import annotations

import binascii
import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.texts import per_text, table

MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 6, 20, 24
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "checked", "key_block", "service")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_CHECKED = re.compile(r"(?:gh[pousr]_|npm_)([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s:,-]*?-----END [A-Z ]*PRIVATE KEY-----")
_SERVICE = re.compile(r"(?:xox[abprs]-[0-9A-Za-z-]{10,}|AIza[0-9A-Za-z_-]{35}(?![0-9A-Za-z_-]))")

#: Keyword in lower case: kind and expression to try where it starts.
KEYWORDS = {**dict.fromkeys(("password", "passwd", "secret", "token", "api_key", "apikey"), ("assign", _ASSIGN)),
            "akia": ("access", _ACCESS),
            **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), ("checked", _CHECKED)),
            "-----begin ": ("key_block", _KEY_BLOCK),
            **dict.fromkeys(("xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-", "aiza"), ("service", _SERVICE))}

_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, what in KEYWORDS.items():
        found.add_word(word, (len(word), *what))
    found.make_automaton()
    return found


def checksum62(body: str) -> str:
    """CRC-32 of ``body`` as six base-62 digits, the ending of checksummed access tokens."""
    n, out = binascii.crc32(body.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = BASE62[digit] + out
    return out


def _valid(kind: str, m: re.Match) -> bool:
    if kind == "assign":
        return len(m[2]) >= MIN_ASSIGNED
    if kind == "access":
        return len(m[0]) >= MIN_ACCESS
    return kind != "checked" or m[2] == checksum62(m[1])


def _hex_runs(text: str) -> list[tuple[int, int]]:
    out, end = [], 0
    for i in [i * MIN_HEX for i, c in enumerate(text[::MIN_HEX]) if c in "0123456789abcdef"]:
        if i < end:
            continue
        start = i
        while start > end and text[start - 1] in "0123456789abcdef":
            start -= 1
        end = _HEX.match(text, i).end()
        if end - start >= MIN_HEX:
            out.append((start, end))
    return out


def spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, end exclusive, by start and then kind.

    Spans of one kind are leftmost and do not overlap; those of different kinds may.
    """
    # Only A to Z are lowered, so positions stay those of the text.
    low = text.lower() if text.isascii() else text.translate(_LOWER)
    hits = sorted((end + 1 - size, kind, rx) for end, (size, kind, rx) in _automaton().iter(low)) \
        if text else []
    out, last = [("hex", a, b) for a, b in _hex_runs(text)], dict.fromkeys(KINDS, 0)
    for start, kind, rx in hits:
        if start >= last[kind] and (m := rx.match(text, start)):
            last[kind] = m.end()
            if _valid(kind, m):
                out.append((kind, start, m.end()))
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str) -> str:
    """The text with every secret replaced by ``[kind]``; overlapping spans become one."""
    out, end = [], 0
    for kind, a, b in spans(text):
        if a >= end:
            out += [text[end:a], f"[{kind}]"]
        end = max(end, b)
    return "".join(out) + text[end:]


def secret_spans(text: Column) -> Column:
    """Struct of one field, ``found``: ``kind:start:end`` of every secret, comma-joined.

    Null and empty texts give ''.  Rows are searched one by one.
    """
    return per_text(lambda t: (",".join(f"{k}:{a}:{b}" for k, a, b in spans(t)),), {"found": "string"})(text)


def without_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns, secrets in the text replaced; null texts stay null."""
    clean = per_text(lambda t: (redact(t),), {"text": "string"})(F.col(text_col))["text"]
    return docs.withColumn(text_col, F.when(F.col(text_col).isNotNull(), clean))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the three basic kinds, and all spans."""
    found = F.col("s.found")
    base = F.filter(F.split(found, ","), lambda s: s.rlike("^(assign|access|hex):"))
    count = lambda kind: F.size(F.filter(F.split(found, ","), lambda s: s.startswith(kind + ":"))).cast("long")
    docs = table(spark, tables_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("s"))
    return docs.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                       count("hex").alias("n_hex"), F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                       found.alias("spans"))
