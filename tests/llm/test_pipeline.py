"""The whole corpus pipeline over a small table folder."""

import collections

import corpus_pipeline


def test_pipeline_packs_what_the_stages_keep(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001).collect()
    documents = {r.doc_id for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id").collect()}
    kept = {p.doc_id for p in pieces}
    assert kept and kept < documents
    ends = collections.Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= 1024
