"""Column expressions shared by the operators.

All helpers return ``pyspark.sql.Column`` objects built from Spark's own
functions so they stay inside whole-stage code generation.
"""

from gridlens.functions.columns import (
    SECONDS_LIMIT,
    app_number,
    bucket_start,
    canonical_json,
    decode_utf8,
    glob_to_regex,
    normalize_epoch,
    split_lines,
)

__all__ = [
    "SECONDS_LIMIT", "app_number", "bucket_start", "canonical_json", "decode_utf8",
    "glob_to_regex", "normalize_epoch", "split_lines",
]
