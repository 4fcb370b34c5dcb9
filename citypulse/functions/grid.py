"""Grid snapping.

A coordinate ``v`` belongs to the cell with index ``round(v * factor)``, where
ties go towards +infinity *on the double product*: with ``s = v * factor``
the index is ``floor(s) + (1 if s - floor(s) >= 0.5 else 0)``.  This is not
decimal half-up rounding, so Spark's ``round``/``bround`` must not be used: at
factor 1000, ``-0.0025`` has index -2 and ``0.5005`` has index 500.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Grid factor of the heatmap and of hourly and on-request mining.
DEFAULT_FACTOR = 1000
#: Grid factor of the standalone mining job.
FINE_FACTOR = 10000


def cell_index(value: Column | str, factor: int = DEFAULT_FACTOR) -> Column:
    """Cell index (long) of a coordinate in degrees."""
    v = F.col(value) if isinstance(value, str) else value
    scaled = v * F.lit(float(factor))
    low = F.floor(scaled)
    return (low + F.when(scaled - low >= F.lit(0.5), F.lit(1)).otherwise(F.lit(0))).cast("long")


def cell_degrees(index: Column | str, factor: int = DEFAULT_FACTOR) -> Column:
    """Degrees of a cell index: ``index / factor`` as a double."""
    i = F.col(index) if isinstance(index, str) else index
    return i.cast("double") / F.lit(float(factor))


# A cell is packed into one long so that FP-growth and joins hash a single
# primitive: the latitude index in the high 32 bits and the longitude index,
# offset by 2^31, in the low 32 bits.  The packing preserves (y, x) order, so
# sorting packed ids sorts cells by latitude, then longitude.
_HALF = 2**31
_LOW_MASK = 2**32 - 1


def pack_cell(y: Column | str, x: Column | str) -> Column:
    """Pack latitude and longitude indexes into one order-preserving long."""
    yc = F.col(y) if isinstance(y, str) else y
    xc = F.col(x) if isinstance(x, str) else x
    return F.shiftleft(yc.cast("long"), 32) + (xc.cast("long") + F.lit(_HALF))


def unpack_y(cell: Column | str) -> Column:
    c = F.col(cell) if isinstance(cell, str) else cell
    return F.shiftright(c, 32)


def unpack_x(cell: Column | str) -> Column:
    c = F.col(cell) if isinstance(cell, str) else cell
    return c.bitwiseAND(F.lit(_LOW_MASK)) - F.lit(_HALF)


def cell_coord(cell: Column | str, factor: int = DEFAULT_FACTOR) -> Column:
    """``struct<latitude, longitude>`` in degrees of a packed cell."""
    return F.struct(
        cell_degrees(unpack_y(cell), factor).alias("latitude"),
        cell_degrees(unpack_x(cell), factor).alias("longitude"),
    )


def coords_of(cells: Column | str, factor: int = DEFAULT_FACTOR) -> Column:
    """Array of packed cells to an array of ``struct<latitude, longitude>``,
    sorted by latitude, then longitude."""
    c = F.col(cells) if isinstance(cells, str) else cells
    return F.transform(F.array_sort(c), lambda e: cell_coord(e, factor))
