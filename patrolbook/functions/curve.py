"""A space-filling curve: one number that keeps rows near each other that are
alike in several ways."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patrolbook.schema import LATITUDE_RANGE, LONGITUDE_RANGE

# Steps that move the bits of a 16-bit number four places apart: shift, then what stays.
SPREAD = [(24, 0x000000FF000000FF), (12, 0x000F000F000F000F), (6, 0x0303030303030303), (3, 0x1111111111111111)]


def interleave(values: list[Column]) -> Column:
    """The bits of up to four numbers below 2^16 in turn, the first one's highest
    bit first (Morton order). Nulls count as 0."""
    total = F.lit(0).cast("long")
    for place, value in enumerate(reversed(values)):
        x = F.coalesce(value.cast("long"), F.lit(0).cast("long"))
        for shift, kept in SPREAD:
            x = (x * (1 + (1 << shift))).bitwiseAND(F.lit(kept))  # the number and its shifted copy don't overlap
        total = total.bitwiseOR(F.shiftleft(x, place))
    return total


def place_and_day() -> Column:
    """Position of a cleaned record on the curve over sub-agency, place and date.

    A step is a day, or some 50 metres. Within a year and a county these numbers vary
    in their ten lowest bits, so sub-agencies are hashed to ten bits too: each of the four
    then has its say from the first cut on.
    """
    def along(c: str, lo: int, hi: int) -> Column:
        return F.floor((F.col(c).cast("double") - lo) / (hi - lo) * 0xFFFF)

    return interleave([F.pmod(F.xxhash64("sub_agency"), F.lit(1024)), along("latitude", *LATITUDE_RANGE),
                       along("longitude", *LONGITUDE_RANGE), F.pmod(F.unix_date("date_of_stop"), F.lit(0x10000))])
