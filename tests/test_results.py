import os
from sigsift.session import materialize, scratch_tables


def test_scratch_tables_are_gone_after_their_block(spark):
    with scratch_tables(spark) as keep:
        table = keep(spark.range(10), "numbers")
        files = table.inputFiles()
        kept = materialize(table.where("id > 6"))
    assert files and not any(os.path.exists(f.removeprefix("file://")) for f in files)
    assert sorted(r.id for r in kept.collect()) == [7, 8, 9]
