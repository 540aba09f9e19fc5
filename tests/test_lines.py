import math
import os

from pyspark.sql import functions as F

from sigsift.layout import VALUE_COLUMNS
from sigsift.operators.merge import read_latest
from sigsift.plans.ingest import IngestTarget, ingest_lines
from sigsift.sources.events import read_events_csv
from sigsift.sources.lines import LINE_KEY, parse_lines, split_lines

# A made-up well-formed event line: label 1 and 28 feature values.
GOOD = ",".join(["1"] + ["0.5"] * 28)


def _lines(spark, texts, source="f.csv"):
    return spark.createDataFrame(
        [(source, i + 1, t) for i, t in enumerate(texts)], "source_file string, line_no long, line string"
    )


def test_quarantine_reasons(spark):
    texts = [
        GOOD,
        "   \t\r",
        ",".join(["1"] * 28),
        ",".join(["1"] * 30),
        GOOD.replace("0.5", "n/a", 1),
        GOOD.replace("0.5", "nan", 1),
        GOOD.replace("0.5", "１", 1),
        GOOD.replace("0.5", "−1", 1),
        GOOD.replace("0.5", "1.2.3", 1),
        GOOD.replace("0.5", "", 1),
        GOOD.replace("0.5", "NaN", 1),
        GOOD.replace("0.5", "-999.0", 1),
        " " + GOOD.replace(",", " , ") + " \r",
        ",".join(VALUE_COLUMNS),
    ]
    good, bad = split_lines(_lines(spark, texts))
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {2: "blank", 3: "field_count", 4: "field_count", 5: "bad_value", 6: "bad_value",
                       7: "bad_value", 8: "bad_value", 9: "bad_value", 14: "bad_value"}
    assert sorted(r.line_no for r in good.collect()) == [1, 10, 11, 12, 13]
    values = {r.line_no: r for r in good.collect()}
    assert values[10].f0 is None and math.isnan(values[11].f0) and values[12].f0 == -999.0
    assert values[13].label == 1.0 and values[13].f27 == 0.5
    assert bad.filter(F.col("line_no") == 2).first().line == "   \t\r"


def test_permissive_parse(spark):
    # Hand-sized lines of a two-column schema: bad tokens and missing fields become NULL.
    texts = ["1.0e+00,2.5", "abc,3", "4", "5,6,7", ",NaN", "  "]
    rows = {r.line_no: (r.a, r.b) for r in parse_lines(_lines(spark, texts), ["a", "b"]).collect()}
    assert rows[1] == (1.0, 2.5) and rows[2] == (None, 3.0) and rows[3] == (4.0, None)
    assert rows[4] == (5.0, 6.0) and rows[5][0] is None and math.isnan(rows[5][1])
    assert 6 not in rows


def test_csv_scan_permissive(spark, scratch_dir):
    path = os.path.join(scratch_dir, "events.csv")
    with open(path, "w") as fh:
        fh.write("1.0e+00,2.5\nabc,3\n4\n5,6,7\n,NaN\n")
    rows = read_events_csv(spark, path, ["a", "b"]).collect()
    got = [(r.a, r.b) for r in rows]
    assert got[0] == (1.0, 2.5) and got[1] == (None, 3.0) and got[2] == (4.0, None) and got[3] == (5.0, 6.0)
    assert got[4][0] is None and math.isnan(got[4][1])


def test_ingestion_is_idempotent(spark, scratch_dir):
    target = IngestTarget(os.path.join(scratch_dir, "ingest"))
    lines = _lines(spark, [GOOD, "junk", GOOD.replace("1", "0", 1)])
    ingest_lines(lines, target)
    first = sorted(read_latest(spark, target.events, LINE_KEY, None).collect())
    # The same file delivered again, twice in one batch, adds nothing.
    ingest_lines(lines.unionByName(lines), target)
    assert sorted(read_latest(spark, target.events, LINE_KEY, None).collect()) == first
    assert read_latest(spark, target.quarantine, LINE_KEY, None).count() == 1
    assert len(first) == 2


def test_line_separators_inside_a_field_are_not_numbers(spark):
    texts = [GOOD.replace("0.5", f"2.5{mark}", 1) for mark in ("\u2028", "\u0085")] + [GOOD + "\u2028"]
    good, bad = split_lines(_lines(spark, texts))
    assert good.count() == 0 and {r.reason for r in bad.collect()} == {"bad_value"}
