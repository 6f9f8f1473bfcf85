"""Time keys that don't depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.date(1970, 1, 1)


def wall_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp (no time zone).

    Casting to a zoned timestamp would shift values by the session zone and
    make distinct wall times collide around daylight-saving changes; this
    key is built from the date and time-of-day fields instead, so it orders
    exactly like the wall-clock values.
    """
    t = F.col(c) if isinstance(c, str) else c
    days = F.datediff(F.to_date(t), F.lit(_EPOCH)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), t)
    return (days * 86_400_000_000 + F.hour(t).cast("long") * 3_600_000_000
            + F.minute(t).cast("long") * 60_000_000 + (seconds * 1_000_000).cast("long"))
