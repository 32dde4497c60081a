"""The quality score on texts it has not learned from."""

import numpy as np

from slotwise.llm.quality import score_quality, train_network


def junk(text, seed):
    marks = ("!!", "***", " | ", "%%%")[seed % 4]
    return marks.join(text.split())


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int, score int")


def test_held_out_accuracy(spark, table, prose):
    texts = [junk(prose(80, i), i) if i % 3 == 0 else prose(80, i) for i in range(600)]
    texts += [None, "", "!" * 50_000, texts[0]]
    known = labels(spark, [(i, int(i % 3 != 0), 0) for i in range(300)] + [(700, 1, 0), (5, 1, 0), (None, 0, 0), (1, None, 0)])
    rows = score_quality(table(texts, ", features int, quality int"), known).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert len(rows) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.5) == (i % 3 != 0) for i in range(300, 600))
    assert right >= 285
    assert scores[603] == scores[0]


def test_few_labels(spark, table):
    docs = table(["a b", None])
    assert {r.score for r in score_quality(docs, labels(spark, [])).collect()} == {0.5}
    assert min(r.score for r in score_quality(docs, labels(spark, [(0, 1, 0)])).collect()) > 0.99
    assert score_quality(table([]), labels(spark, [(0, 1, 0)])).count() == 0


def test_probabilities_are_calibrated():
    random = np.random.default_rng(1)
    features = random.normal(size=(8000, 32))
    chance = 1 / (1 + np.exp(-2 * features[:, 0]))
    network = train_network(features[:4000], (random.random(4000) < chance[:4000]).astype(float))
    found = network.probability(features[4000:])
    for low in (0.1, 0.4, 0.7):
        some = (found >= low) & (found < low + 0.2)
        assert abs(found[some].mean() - chance[4000:][some].mean()) < 0.08
