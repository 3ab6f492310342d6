"""Column functions: tokenizing and case folding, time buckets, address parts."""

from logtally.functions.mail import email_domain, normalize_email
from logtally.functions.text import (
    SEPARATOR_CLASS,
    TOKEN_PATTERN,
    fold_case,
    tokenize,
    tokenize_kept,
)
from logtally.functions.time import (
    DAY_MS,
    HOUR_MS,
    day_bucket,
    epoch_ms,
    hour_bucket,
    run_time_ms,
    time_bucket,
)

__all__ = [
    "DAY_MS", "HOUR_MS", "SEPARATOR_CLASS", "TOKEN_PATTERN", "day_bucket", "email_domain",
    "epoch_ms", "fold_case", "hour_bucket", "normalize_email", "run_time_ms", "time_bucket",
    "tokenize", "tokenize_kept",
]
