"""Token shards: exact round trip, order, repeated keys and keyed access."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from sigsift.llm.token_shards import Shard, read_documents, write_shards

TOKENIZER = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def test_round_trip_in_order(spark, scratch_dir):
    texts = {i: f"number {i} of many words " * (i % 50) for i in range(3, 400, 3)} | {900: None, 901: "", 902: "a <|endoftext|> b"}
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, start string")
    write_shards(docs.repartition(5), f"{scratch_dir}/a", TOKENIZER, shard_bytes=2000)
    library, start = Tokenizer.from_file(TOKENIZER), 0
    found = {r.doc_id: r for r in read_documents(spark, f"{scratch_dir}/a").collect()}
    assert found.keys() == texts.keys()
    for doc_id in sorted(texts):
        ids = [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    rows = spark.read.parquet(f"{scratch_dir}/a").collect()
    assert len(rows) > 5
    held = next(r for r in rows if r.first_doc <= 300 <= r.last_doc)
    assert len(Shard(held).get(300)) == found[300].n_tokens
    assert all(Shard(held).get(k) is None for k in range(5000, 5100))


def test_repeated_keys_nulls_and_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([(7, "one"), (7, "one two"), (7, "one"), (None, "no key")], "doc_id long, text string")
    write_shards(docs, f"{scratch_dir}/b", TOKENIZER)
    rows = sorted(tuple(r)[:3] for r in read_documents(spark, f"{scratch_dir}/b").collect())
    assert [r[0] for r in rows] == [-(2**63), 7, 7, 7]
    assert sorted(r[2] for r in rows) == [2, 2, 3, 3]
    assert [r[1] for r in rows] == [0, *np.cumsum([r[2] for r in rows])[:-1].tolist()]
    write_shards(docs.limit(0), f"{scratch_dir}/c", TOKENIZER)
    assert read_documents(spark, f"{scratch_dir}/c").count() == 0
