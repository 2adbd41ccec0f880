"""Record header access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_header(headers: Column | str, name: str) -> Column:
    """UTF-8 text of the last header called ``name`` (exact), or null.

    Header lists may repeat a name; the last one counts. A map would reject
    repeated names, so the list is filtered instead.
    """
    headers = F.col(headers) if isinstance(headers, str) else headers
    matching = F.filter(headers, lambda h: h["key"] == F.lit(name))
    return F.try_element_at(matching, F.lit(-1))["value"].cast("string")
