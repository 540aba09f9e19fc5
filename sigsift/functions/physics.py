"""Kinematic features of a collision event as column expressions.

NULL inputs give NULL. A negative radicand in the transverse mass gives NaN, which is
what ``sqrt`` returns for a negative argument, rather than an error.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Mass used for the lepton energy, in GeV: close to the muon mass.
LEPTON_MASS = 0.105


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lepton_energy(pt: ColumnOrName, mass: float = LEPTON_MASS) -> Column:
    """``sqrt(pt^2 + mass^2)``: the lepton energy from its transverse momentum alone.

    Pseudorapidity plays no part, as in the original feature definition.
    """
    p = _col(pt)
    return F.sqrt(p * p + F.lit(mass * mass))


def scalar_sum(cols: list[ColumnOrName]) -> Column:
    """Left-to-right sum of the given columns (the event's ``ht`` for the jet pT list)."""
    return reduce(add, [_col(c) for c in cols])


def transverse_mass(
    pt: ColumnOrName, phi: ColumnOrName, met: ColumnOrName, met_phi: ColumnOrName
) -> Column:
    """``sqrt(2 * pt * met * (1 - cos(phi - met_phi)))``, angles in radians."""
    return F.sqrt(
        F.lit(2.0) * _col(pt) * _col(met) * (F.lit(1.0) - F.cos(_col(phi) - _col(met_phi)))
    )


def count_above(cols: list[ColumnOrName], threshold: float = 0.5) -> Column:
    """How many of the columns are strictly greater than ``threshold``, as an int.

    NaN compares greater than any number in Spark, so an uncleaned NaN counts.
    """
    return reduce(add, [(_col(c) > F.lit(threshold)).cast("int") for c in cols])


def class_weight(
    label: ColumnOrName, positive: float = 2.0, negative: float = 1.0
) -> Column:
    """Row weight: ``positive`` where the label is 1.0, otherwise ``negative``."""
    return F.when(_col(label) == F.lit(1.0), F.lit(positive)).otherwise(F.lit(negative))
