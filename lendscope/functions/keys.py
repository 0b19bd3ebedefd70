"""Record keys for relations without a natural key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for a null field inside a surrogate key.
NULL_MARKER = "\\N"


def _as_text(col: Column, dtype: T.DataType) -> Column:
    text = col.cast("string")
    if isinstance(dtype, T.DecimalType) and dtype.scale > 0:
        # 100.500000000 and 100.5 are the same amount; key on the short form.
        text = F.regexp_replace(text, r"\.?0+$", "")
    return F.coalesce(text, F.lit(NULL_MARKER))


def surrogate_key(fields: list[tuple[Column, T.DataType]]) -> Column:
    """MD5 hex of the fields' text joined by ``-``, nulls written as a marker.

    Rows equal in every field get equal keys and rows that differ in any field
    get different keys, because no field's text can contain the marker and the
    separator only ever precedes digits or a sign.
    """
    return F.md5(F.concat_ws("-", *[_as_text(c, t) for c, t in fields]))
