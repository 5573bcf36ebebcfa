"""Text expressions: redaction and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The value of an ``appid=`` query parameter runs up to the next '&',
# white space, closing parenthesis, quote or the end of the text.
APPID_VALUE = r"(appid=)[^&\s)'\"]*"
REDACTED = "***"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def redact_api_key(text: str | Column) -> Column:
    """Replace the value of every ``appid=`` parameter with ``***``."""
    return F.regexp_replace(_col(text), APPID_VALUE, "$1" + REDACTED)


def normalise_spaces_upper(text: str | Column) -> Column:
    """Upper case, runs of white space collapsed to one space, ends trimmed."""
    return F.trim(F.regexp_replace(F.upper(_col(text)), r"\s+", " "))
