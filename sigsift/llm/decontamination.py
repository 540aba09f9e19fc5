"""Finds benchmark passages in training documents by winnowing.

A window is ten consecutive words of a benchmark item. Of every six consecutive five-word
hashes only the smallest is kept, on both sides. Any ten words that a document shares with
an item hold the same six hashes, so they keep the same smallest one and meet in the join:
no shared window is missed. Documents that meet an item are then compared window by window
on the words themselves. Everything runs as DataFrame expressions.

Words are runs of lower-case letters, digits and non-ASCII characters after A-Z are
lower-cased. An item with fewer than ten words is one window of its own length, joined on
the hash of all its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigsift.llm.frames import broadcast_if_small, read_table, text_of
from sigsift.session import materialize

WINDOW = 10
GRAM = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: str | Column) -> Column:
    """The words of each text as an array; NULL has none."""
    text = text_of(text)
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _slices(array: str, length: int, make) -> Column:
    """``make`` of each run of ``length`` elements of the array column; none if it is shorter."""
    size = F.size(array)
    starts = F.when(size >= length, F.sequence(F.lit(1), size - (length - 1))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: make(F.slice(array, i, length)))


def _marks(texts: DataFrame, short: list[int]) -> DataFrame:
    """``texts`` (with a column words) beside ``marks``: winnowed hashes, and those of all ``short`` runs."""
    hashed = texts.withColumn("grams", _slices("words", GRAM, F.xxhash64))
    marks = [F.array_distinct(_slices("grams", WINDOW - GRAM + 1, F.array_min))]
    marks += [F.array_distinct(_slices("words", n, lambda run, n=n: F.xxhash64(F.lit(n), run))) for n in short]
    return hashed.withColumn("marks", F.concat(*marks)).drop("grams")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and every occurrence of a benchmark window in them.

    Returns ``sizes`` (doc_id, text_key, n_words) and ``hits`` (doc_id, text_key, item_id,
    start, length), with ``start`` the 0-based number of the first word. ``text_key`` is a hash
    of the text: rows that repeat both doc_id and text count once, and a doc_id that repeats
    with another text stays apart. Items without words never occur.
    """
    items = materialize(benchmark.select("item_id", words_of("text").alias("words")).where("size(words) > 0"), "items")
    sizes = F.least(F.size("words"), F.lit(WINDOW))
    lengths = sorted(r[0] for r in items.select(sizes).distinct().collect())  # ten numbers at most
    short = [n for n in lengths if n < WINDOW]
    whole = F.when(F.size("words") < WINDOW, F.array(F.xxhash64(F.size("words"), "words"))).otherwise(F.col("marks"))
    item_marks = materialize(_marks(items, []).select(F.explode(whole).alias("mark")).distinct(), "item-marks")

    texts = docs.select("doc_id", text_of("text").alias("text")).withColumn("text_key", F.xxhash64("text"))
    marked = _marks(texts.select("doc_id", "text_key", words_of("text").alias("words")), short)
    rows = marked.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), F.explode_outer("marks").alias("own"))
    met = rows.join(broadcast_if_small(item_marks), F.col("own") == F.col("mark"), "left")
    by_doc = met.groupBy("doc_id", "text_key").agg(F.max("n_words").alias("n_words"), F.count("mark").alias("n_met"))
    by_doc = materialize(by_doc, "document-sizes")

    suspects = by_doc.where("n_met > 0").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    opened = texts.join(suspects, same, "left_semi").dropDuplicates(["doc_id", "text_key"])
    opened = opened.select("doc_id", "text_key", words_of("text").alias("words"))
    joined = lambda run: F.array_join(run, " ")
    windows = [items.where(F.size("words") >= n if n == WINDOW else F.size("words") == n).select("item_id", F.explode(_slices("words", n, joined)).alias("window")) for n in lengths]
    runs = [opened.select("doc_id", "text_key", F.lit(n).alias("length"), F.posexplode(_slices("words", n, joined)).alias("start", "run")) for n in lengths]
    if not lengths:
        return by_doc.drop("n_met"), by_doc.select("doc_id", "text_key", F.lit(None).alias("item_id"), F.lit(0).alias("start"), F.lit(0).alias("length")).limit(0)
    all_windows, all_runs = windows[0], runs[0]
    for more_windows, more_runs in zip(windows[1:], runs[1:], strict=True):
        all_windows, all_runs = all_windows.union(more_windows), all_runs.union(more_runs)
    known = broadcast_if_small(materialize(all_windows.distinct(), "item-windows"))
    hits = all_runs.join(known, F.col("run") == F.col("window")).select("doc_id", "text_key", "item_id", "start", "length")
    return by_doc.drop("n_met"), hits


def leak_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document is benchmark text.

    doc_id, n_words, n_hit (words inside any occurrence), n_items (items with occurring
    windows), items_sha256 (of their sorted, comma-joined ids) and contaminated. Repeated
    rows give one row.
    """
    sizes, hits = find_leaks(docs, benchmark)
    hits = materialize(hits, "hits")
    keys = [F.col("doc_id").alias("id"), F.col("text_key").alias("key")]
    places = hits.select(*keys, F.explode(F.sequence("start", F.expr("start + length - 1"))).alias("at")).distinct()
    covered = places.groupBy("id", "key").agg(F.count("at").alias("n_hit"))
    items = hits.groupBy(*keys).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    joined = sizes
    for part in (covered, items):
        same = joined["doc_id"].eqNullSafe(part["id"]) & (joined["text_key"] == part["key"])
        joined = joined.join(part, same, "left").drop("id", "key")
    n_hit, found = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(found, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no window of the benchmark occurs."""
    _, hits = find_leaks(docs, benchmark)
    hit = materialize(hits.select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key")).distinct(), "leaking")
    own = docs["doc_id"].eqNullSafe(hit["hit_id"]) & (F.xxhash64(text_of(docs["text"])) == hit["hit_key"])
    return docs.join(hit, own, "left_anti")


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the ``documents`` table, per document."""
    return leak_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
