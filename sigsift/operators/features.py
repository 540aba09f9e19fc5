"""Append the derived kinematic features to an event table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sigsift.functions.physics import count_above, lepton_energy, scalar_sum, transverse_mass
from sigsift.layout import (
    BTAG_COLUMNS,
    HT_COLUMNS,
    LEPTON_PHI,
    LEPTON_PT,
    MET,
    MET_PHI,
)


def add_physics_features(
    df: DataFrame,
    ht_columns: list[str] | None = None,
    btag_columns: list[str] | None = None,
    btag_threshold: float = 0.5,
) -> DataFrame:
    """Append ``lepton_energy``, ``ht``, ``mt_lep_met`` and ``n_bjets``.

    ``ht`` sums ``ht_columns`` (by default the four jet pT values and ``f21``, as the
    original workflow defines it). ``n_bjets`` counts b-tags strictly above the
    threshold. One projection, fused with whatever precedes it.
    """
    return df.withColumns(
        {
            "lepton_energy": lepton_energy(LEPTON_PT),
            "ht": scalar_sum(ht_columns or HT_COLUMNS),
            "mt_lep_met": transverse_mass(LEPTON_PT, LEPTON_PHI, MET, MET_PHI),
            "n_bjets": count_above(btag_columns or BTAG_COLUMNS, btag_threshold),
        }
    )
