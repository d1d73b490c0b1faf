"""Reading phone numbers typed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE_NUMBER = r"^\s*([+-]?[0-9]+)\s*$"


def whole_number(text: str | Column) -> Column:
    """The text as a BIGINT when it is a whole number (surrounding white space
    and a leading sign allowed); null for any other text, such as '+91 98...'."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract(c.cast("string"), _WHOLE_NUMBER, 1).try_cast("bigint")
