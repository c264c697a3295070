"""The corpus pipeline end to end on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from tripmart import session


def test_every_stage_hands_on_documents(spark, sf0001):
    docs = session.read_table(session.prepare(spark), sf0001, "documents")
    columns = docs.columns
    folder = session.run_folder(spark, "test-pipeline")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf0001).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        sizes.append(docs.select("doc_id").distinct().count())
        assert name == "packing" or docs.columns == columns
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] == sizes[-2] > 0.5 * sizes[0]


def test_texts_are_rewritten_once(spark, capsys):
    prepared = session.prepare(spark)
    docs = prepared.createDataFrame([(1, "one line\nanother line"), (2, "one line"), (3, "one line\na third")], "doc_id long, text string")
    cleaned = corpus_pipeline.drop_repeated_lines(prepared, docs, "")
    capsys.readouterr()
    cleaned.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(map(tuple, cleaned.collect())) == [(1, "one line\nanother line"), (3, "a third")]


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    """Made-up texts: copies under other ids, one id with two texts, repeated rows and rows without id or text."""
    prepared = session.prepare(spark)
    text, other, third = (" ".join(f"{word}{i}" for i in range(60)) for word in ("alder", "birch", "cedar"))
    rows = [(1, text), (5, text + " end"), (5, other), (7, third), (7, third), (None, third), (8, None), (8, None), (9, ""), (None, "only here")]
    docs = prepared.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(prepared, docs, "").collect()
    want = [(1, text), (5, other), (7, third), (8, None), (8, None), (9, ""), (None, "only here")]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, want))
    assert corpus_pipeline.keep_one_of_near_duplicates(prepared, docs.limit(0), "").isEmpty()
