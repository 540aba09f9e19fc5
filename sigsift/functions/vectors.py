"""Vector helpers that stay in the JVM."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_element(col: Column | str, index: int = 1) -> Column:
    """Element ``index`` of an MLlib vector column as a double.

    Typical use: the positive-class entry of ``probability`` or ``rawPrediction``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return vector_to_array(c)[index]
