"""Column helpers: time buckets, epoch units, text decoding, patterns, JSON."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time below this is taken to be in seconds rather than milliseconds.
SECONDS_LIMIT = 9999999999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts, width_ms: int, origin_ms: int = 0) -> Column:
    """Start of the half-open bucket holding ``ts``: floor modulo, so negative times work."""
    ts = _col(ts)
    return ts - F.pmod(ts - F.lit(origin_ms), F.lit(width_ms))


def normalize_epoch(ts) -> Column:
    """Times below 9999999999 are seconds and are scaled to milliseconds."""
    ts = _col(ts)
    return F.when(ts < F.lit(SECONDS_LIMIT), ts * 1000).otherwise(ts)


def decode_utf8(content) -> Column:
    """Binary to text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(content).cast("string"))


def split_lines(text, delimiter: str = "\n") -> Column:
    """Split text on a literal delimiter; a trailing delimiter adds no empty line.

    Empty text gives an empty array; null text gives null.
    """
    text = _col(text)
    parts = F.split(text, re.escape(delimiter), -1)
    trimmed = F.when(text.endswith(F.lit(delimiter)),
                     F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(trimmed)


def canonical_json(value_json) -> Column:
    """Comparable form of a JSON value: ``123`` equals ``123.0``, ``"123"`` does not.

    Text that is not valid JSON is compared as written.
    """
    v = _col(value_json)
    parsed = F.try_parse_json(v)
    number = F.when(v.rlike(r"^\s*-?\d[\d.eE+-]*\s*$"), F.try_variant_get(parsed, "$", "double"))
    # Beyond 2^53 a double no longer tells whole numbers apart.
    return F.coalesce(F.when(F.abs(number) < 2.0 ** 53, (number + 0.0).cast("string")), F.to_json(parsed),
                      F.concat(F.lit("\u0000raw:"), v))


def app_number(app_id) -> Column:
    """Numeric application number: the digits after the last ``_`` of an id."""
    return F.regexp_extract(_col(app_id), r"_(\d+)$", 1).try_cast("bigint")


def glob_to_regex(pattern: str) -> str:
    """Translate a whole-name glob into an anchored Java regular expression.

    ``*`` is any run of characters, ``?`` one character, ``[..]`` a class
    (``[!..]`` negated) and ``{a,b}`` alternatives, which may nest.
    """
    out = []
    i, n, depth = 0, len(pattern), 0
    while i < n:
        ch = pattern[i]
        if ch == "\\" and i + 1 < n:
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif ch == "{":
            depth += 1
            out.append("(?:")
        elif ch == "}" and depth > 0:
            depth -= 1
            out.append(")")
        elif ch == "," and depth > 0:
            out.append("|")
        else:
            out.append(re.escape(ch))
        i += 1
    return r"(?s)\A(?:" + "".join(out) + r")\z"
