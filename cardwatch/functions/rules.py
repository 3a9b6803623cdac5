"""Rule flags.  Every flag is a boolean that is never NULL: an unknown input gives false."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Speed above which consecutive payments imply impossible travel, in km/h.
MAX_KMH = 1000.0
# Amount, in the payment's own currency, above which a payment abroad is suspected.
LARGE_AMOUNT = 1000.0
# The same limit for KRW amounts: 1,000 USD at about 1,300 KRW per USD.
LARGE_AMOUNT_KRW = 1_300_000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _no_nan(c: Column) -> Column:
    # NaN sorts above every number in Spark, so NaN > limit would be true.
    return F.when(~F.isnan(c), c)


def impossible_travel(speed, max_kmh: float = MAX_KMH) -> Column:
    return F.coalesce(_no_nan(_col(speed)) > F.lit(max_kmh), F.lit(False))


def out_of_home(country, home) -> Column:
    """Merchant country differs from home country, both compared as stored."""
    return F.coalesce(_col(country) != _col(home), F.lit(False))


def suspected(travel, abroad, amount, limit: float = LARGE_AMOUNT) -> Column:
    """Impossible travel, or a payment abroad larger than ``limit``."""
    large = F.coalesce(_no_nan(_col(amount)) > F.lit(limit), F.lit(False))
    return F.coalesce(_col(travel), F.lit(False)) | (F.coalesce(_col(abroad), F.lit(False)) & large)


def country_hop(prev_country, country, minutes, within: int = 60) -> Column:
    """Merchant country changed less than ``within`` minutes after the previous payment."""
    return F.coalesce(
        (_col(prev_country) != _col(country)) & (_col(minutes) < F.lit(within)), F.lit(False)
    )
