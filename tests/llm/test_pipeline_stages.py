"""Stages of the corpus pipeline on odd rows.  All texts here are made up for the tests."""

import corpus_pipeline


def test_near_duplicates_without_own_ids_go(spark):
    """One of each group stays, also where documents have no id or share one."""
    first, second, third = (" ".join(f"{k}{i}" for i in range(60)) for k in "abc")
    rows = [(None, first), (None, first + " end"), (7, first + " other end"), (None, second), (5, third), (5, third + " end"), (5, "something else"), (5, "something else"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    found = sorted((str(r.doc_id), (r.text or "")[:2]) for r in kept)
    assert found == [("5", "c0"), ("5", "so"), ("7", "a0"), ("None", ""), ("None", "b0")]
