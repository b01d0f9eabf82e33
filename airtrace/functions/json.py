"""JSON text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value.

    The parser stops after the first value, so the text is tried inside an array
    and inside an object: nothing but one value fits both.
    """
    fits = [F.try_parse_json(F.concat(F.lit(a), text, F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"v":', "}"))]
    return fits[0] & fits[1]
