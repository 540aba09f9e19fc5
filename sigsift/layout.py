"""Column layout of the collision event tables.

The default layout is the HIGGS-style event record: a label followed by 28 measured
quantities ``f0``..``f27`` (lepton, missing energy, four jets, seven reconstructed
masses). Operators take column lists as parameters, so other labelled numeric
tables work too; these names are only the defaults.
"""

from __future__ import annotations

LABEL = "label"
EVENT_ID = "event_id"
VERSION = "reco_version"

# Measured quantities, in file order: lepton pT/eta/phi, missing-energy magnitude/phi,
# jets 1-4 (pT, eta, phi, b-tag each), then m_jj, m_jjj, m_lv, m_jlv, m_bb, m_wbb, m_wwbb.
RAW_FEATURES = [f"f{i}" for i in range(28)]

# The label and the measured quantities: the 29 values of one event-file line.
VALUE_COLUMNS = [LABEL] + RAW_FEATURES

# Derived kinematic features, appended after the raw ones in this order.
DERIVED_FEATURES = ["lepton_energy", "ht", "mt_lep_met", "n_bjets"]

# The 32 model inputs in their fixed order.
FEATURES = RAW_FEATURES + DERIVED_FEATURES

# Inputs of the derived features.
LEPTON_PT, LEPTON_PHI = "f0", "f2"
MET, MET_PHI = "f3", "f4"
# Jet transverse momenta plus m_jj: the scalar sum the original workflow calls ht.
HT_COLUMNS = ["f5", "f9", "f13", "f17", "f21"]
# b-tag discriminants of jets 1-4.
BTAG_COLUMNS = ["f8", "f12", "f16", "f20"]

# Marker for a missing measurement in delivered data.
SENTINEL = -999.0

# Metadata columns of a delivered event record, in table order.
RECORD_COLUMNS = [
    EVENT_ID,
    "run_number",
    "lumi_block",
    "recorded_at",
    "ingested_at",
    VERSION,
    "source_file",
]
EVENT_COLUMNS = RECORD_COLUMNS + VALUE_COLUMNS
