"""Structured Streaming jobs: ingestion, preparation and scoring of arriving records.

Each job reads its table folder as a file stream, processes micro-batches with
``foreachBatch`` and merges results into keyed tables with idempotent upserts.
Progress lives in a checkpoint folder beside the target, so a stopped job resumes
where it left off, and a replayed micro-batch changes nothing.
"""
