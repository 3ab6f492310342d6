"""Mail address helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ascii_lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# Leading or trailing runs of the six ASCII white-space characters.
_EDGE_SPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z"


def strip_space(text: Column | str) -> Column:
    """Text with surrounding ASCII white space removed."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def normalize_email(email: Column | str = "email") -> Column:
    """Address with surrounding white space removed and ASCII letters lower-cased."""
    return _ascii_lower(strip_space(email))


def email_domain(email: Column | str = "email") -> Column:
    """Text after the last '@', trimmed and ASCII lower-cased; null if absent or empty."""
    email = _col(email)
    domain = _ascii_lower(strip_space(F.substring_index(email, "@", -1)))
    return F.when(email.contains("@") & (domain != F.lit("")), domain)
