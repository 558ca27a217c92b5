"""UTC date expressions that do not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def utc_midnight(day: date, days_later: int = 0) -> Column:
    """Return the start of a UTC date as a constant, which allows predicate pushdown.

    The value is computed in microseconds, so it can exceed Python's `date.max`.
    """
    epoch_days = (day - date(1970, 1, 1)).days + days_later
    return F.timestamp_micros(F.lit(epoch_days * _MICROS_PER_DAY))
