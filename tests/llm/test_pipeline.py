"""The corpus pipeline over small tables that are made up for the test."""

import tempfile

import corpus_pipeline


def test_every_stage_takes_effect(spark, table, prose):
    item = prose(40, 500)
    passage = prose(60, 501)
    texts = [prose(90, i) for i in range(40)]
    texts += [" !! ".join(prose(90, 100 + i).split()) for i in range(40)]
    texts += [texts[0], texts[1] + " more", f"{prose(80, 200)} {item}", f"{prose(80, 201)}\n{passage}", f"{prose(80, 202)}\n{passage}", None]
    path = tempfile.mkdtemp(prefix="corpus-")
    table(texts).write.parquet(path + "/documents.parquet")
    quality = [(i, int(i < 40)) for i in range(80)]
    spark.createDataFrame(quality, "doc_id bigint, quality int").write.parquet(path + "/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(path + "/benchmark.parquet")

    docs = table(texts, ", score int, component_id int")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, path).columns == docs.columns

    rows = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, path).collect()}
    assert set(range(40)) <= set(rows)  # good texts stay
    assert not set(range(40, 80)) & set(rows)  # signs between all words
    assert 82 not in rows  # a benchmark item
    assert 83 in rows and 84 in rows
    assert len(rows[84]) < len(rows[83])  # the passage stays in the first document only
