import math

import pytest
from pyspark.sql import functions as F

from sigsift.functions import (
    class_weight,
    count_above,
    keyed_uniform,
    lepton_energy,
    scalar_sum,
    transverse_mass,
    vector_element,
)


def test_lepton_energy_ignores_eta(spark):
    df = spark.createDataFrame([(2.0, 5.0), (None, 1.0)], "pt double, eta double")
    out = [r[0] for r in df.select(lepton_energy("pt")).collect()]
    assert out[0] == pytest.approx(2.002754, abs=1e-6)
    assert out[1] is None


def test_scalar_sum_is_left_to_right_and_null_propagating(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0, 5.0), (1.0, None, 3.0, 4.0, 5.0)], "a double, b double, c double, d double, e double")
    out = [r[0] for r in df.select(scalar_sum(["a", "b", "c", "d", "e"])).collect()]
    assert out == [15.0, None]


def test_transverse_mass_and_negative_radicand(spark):
    df = spark.createDataFrame([(2.0, math.pi, 1.0, 0.0), (-2.0, math.pi, 1.0, 0.0)], "pt double, phi double, met double, mphi double")
    out = [r[0] for r in df.select(transverse_mass("pt", "phi", "met", "mphi")).collect()]
    assert out[0] == pytest.approx(2.828427, abs=1e-6)
    assert math.isnan(out[1])


def test_count_above_is_strict(spark):
    df = spark.createDataFrame([(0.0, 0.5, 1.0, 2.0), (float("nan"), 0.0, 0.0, 0.0)], "a double, b double, c double, d double")
    out = [r[0] for r in df.select(count_above(["a", "b", "c", "d"]).alias("n")).collect()]
    assert out == [2, 1]
    assert dict(df.select(count_above(["a"]).alias("n")).dtypes)["n"] == "int"


def test_class_weight(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (None,)], "label double")
    assert [r[0] for r in df.select(class_weight("label")).collect()] == [2.0, 1.0, 1.0]


def test_keyed_uniform_matches_md5_rule(spark):
    import hashlib

    ids = [0, 1, 42, 123456789012, -7]
    df = spark.createDataFrame([(i,) for i in ids], "event_id bigint")
    got = {r[0]: r[1] for r in df.select("event_id", keyed_uniform("event_id", "split42")).collect()}
    for i in ids:
        h = hashlib.md5(f"{i}:split42".encode()).hexdigest()[:8]
        assert got[i] == int(h, 16) / 2**32


def test_vector_element(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(Vectors.dense([0.25, 0.75]),)], ["v"])
    assert df.select(vector_element("v", 1)).first()[0] == 0.75
    assert df.select(vector_element(F.col("v"), 0)).first()[0] == 0.25
