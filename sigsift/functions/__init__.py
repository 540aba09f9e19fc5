"""Column expressions: physics features, keyed hash draws and vector elements.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so it runs
inside whole-stage code generation with no Python in the executor path.
"""

from sigsift.functions.draws import hash_uniform, keyed_uniform
from sigsift.functions.physics import (
    class_weight,
    count_above,
    lepton_energy,
    scalar_sum,
    transverse_mass,
)
from sigsift.functions.vectors import vector_element

__all__ = [
    "class_weight",
    "count_above",
    "hash_uniform",
    "keyed_uniform",
    "lepton_energy",
    "scalar_sum",
    "transverse_mass",
    "vector_element",
]
