"""Title helpers: percent-escape detection and decoding.

Extraction keeps titles byte-exact, so ``Caf%C3%A9`` and ``Café`` are two
pages. Decoding is a small vectorised helper: Spark has no built-in that turns
escapes into bytes and rejects invalid UTF-8 without touching ``+``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType
from urllib.parse import unquote_to_bytes

# A '%' followed by two hexadecimal digits, either case.
ESCAPE_PATTERN = r"%[0-9A-Fa-f]{2}"


def has_percent_escape(title: Column | str) -> Column:
    col = F.col(title) if isinstance(title, str) else title
    return col.rlike(ESCAPE_PATTERN)


def _decode_one(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        return unquote_to_bytes(text).decode("utf-8")
    except UnicodeDecodeError:
        return None


@pandas_udf(StringType())
def percent_decode(titles: pd.Series) -> pd.Series:
    """Every ``%XX`` escape replaced by its byte, the result read as UTF-8;
    null when those bytes are not valid UTF-8. ``+`` stays ``+``."""
    return titles.map(_decode_one)
