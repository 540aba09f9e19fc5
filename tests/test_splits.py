import math
from collections import Counter

from pyspark.sql import functions as F

from sigsift.operators.split import cap_rows, keyed_split, random_split
from sigsift.plans import events


def test_random_split_share_and_reproducibility(spark, sf001):
    first = events.random_split_table(spark, sf001)
    rows = dict(first.collect())
    n = len(rows)
    train = sum(1 for s in rows.values() if s == "train")
    assert abs(train - 0.8 * n) <= 4 * math.sqrt(0.16 * n)
    again = dict(events.random_split_table(spark, sf001).repartition(3).collect())
    assert again == rows
    assert n == events.clean_events_table(spark, sf001).count()


def test_random_split_does_not_depend_on_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "event_id")
    a = dict(random_split(df).collect())
    b = dict(random_split(df.repartition(7)).collect())
    assert a == b


def test_keyed_split_ignores_repeats_and_order(spark):
    df = spark.createDataFrame([(i,) for i in [5, 1, 5, 3, 1]], "event_id long")
    a = {r.event_id: r.split for r in keyed_split(df).collect()}
    b = {r.event_id: r.split for r in keyed_split(df.orderBy(F.desc("event_id")).repartition(2)).collect()}
    assert a == b


def test_cap_is_a_sub_multiset(spark, sf001):
    source = spark.read.parquet(f"{sf001}/collision_events.parquet")
    capped = events.cap_events_table(spark, sf001, n=1000)
    got = capped.collect()
    assert len(got) == 1000 and capped.columns == source.columns
    def key(r):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in r)

    have = Counter(key(r) for r in source.collect())
    for row, count in Counter(key(r) for r in got).items():
        assert count <= have[row]
    assert cap_rows(source, 10**9).count() == source.count()
