"""Scoring, mixing and the pipeline, on the shared tables and on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from adfacts.llm import mixing, quality, recurrent, toxicity
from adfacts.llm.tables import read_table, saved

ODD = [(1, None, "b"), (2, "", None), (3, "one two three", "a"), (3, "one two three", "a"), (None, "four " * 30_000, "b")]
SCHEMA = "doc_id long, text string, source string"


def accuracy(spark, folder: str, scored, label: str, columns: str = "predicted") -> float:
    labels = read_table(spark, folder, "labels").where(f"{label} is not null")
    rows = scored.where("held_out").join(labels, "doc_id").selectExpr(columns, label).collect()
    assert len(rows) > 50
    return float(np.mean([r[0] == r[1] for r in rows]))


def test_toxicity_on_held_out_documents(spark, sf01):
    scored = toxicity.document_toxicity(spark, sf01).persist()
    rows = scored.where("held_out").join(read_table(spark, sf01, "labels"), "doc_id").select("predicted", "toxic").collect()
    found = [r.predicted for r in rows if r.toxic == 1]
    flagged = [r.predicted for r in rows if r.toxic == 0]
    assert len(found) >= 5 and np.mean(found) > 0.5
    assert len(flagged) > 50 and np.mean(flagged) < 0.05
    assert scored.where("score is null or score < 0 or score > 1").count() == 0


def test_quality_on_held_out_documents(spark, sf01):
    assert accuracy(spark, sf01, quality.document_quality(spark, sf01), "quality") >= 0.9


def test_scores_of_odd_rows(spark, sf01):
    rows, labels = spark.createDataFrame(ODD, SCHEMA), read_table(spark, sf01, "labels")
    documents = read_table(spark, sf01, "documents")
    for scored in (
        toxicity.scored(rows, toxicity.fit(documents, labels)),
        quality.scored(rows, quality.fit(documents, labels)),
        toxicity.scored(rows, toxicity.fit(rows, labels.limit(0))),
        quality.scored(rows, quality.fit(rows, labels.limit(0))),
    ):
        scores = [r.score for r in scored.collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)


def test_gradients_of_the_network():
    draw = np.random.default_rng(5)
    net = {k: x.astype(np.float64) + draw.normal(0, 0.1, x.shape) for k, x in recurrent.fresh(2, 1).items()}
    x, filled, y = draw.normal(size=(4, 6, 2)), np.array([6, 3, 1, 5]), np.array([1.0, 0, 1, 0])

    def loss():
        p = recurrent.sigmoid(recurrent.logits(net, x, filled))
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    slopes, by_input = recurrent.gradients(net, x, filled, y)
    net["x"] = x
    for name, slope in [*slopes.items(), ("x", by_input)]:
        at = tuple(draw.integers(0, n) for n in net[name].shape)
        before = net[name][at]
        net[name][at] = before + 1e-2
        up = loss()
        net[name][at] = before - 1e-2
        down = loss()
        net[name][at] = before
        assert (up - down) / 2e-2 == pytest.approx(slope[at], abs=2e-4)


def test_targets_and_copies(spark):
    # 1000 documents of 10 words in source a, 100 in b, 10 in c, 300 without a source
    sizes = {"a": 1000, "b": 100, "c": 10, None: 300}
    rows = [(i, "w " * 10, s) for s, n in sizes.items() for i in range(n)]
    rows = [(n, text, s) for n, (_, text, s) in enumerate(rows)]
    frame = spark.createDataFrame(rows, SCHEMA)
    rates = {r.source: (r.source_size, r.target) for r in mixing.rates(frame).collect()}
    # weights 1, 2, 3 and 1 again; b and c stop at three times their size, a and null share the rest
    assert rates == {"a": (10000, 5400.0), "b": (1000, 3000.0), "c": (100, 300.0), None: (3000, 5400.0)}
    taken = {r.source: r["n"] for r in mixing.mixed(frame).groupBy("source").agg({"*": "count"}).toDF("source", "n").collect()}
    assert taken["b"] == 300 and taken["c"] == 30
    assert abs(taken["a"] - 540) < 80 and abs(taken[None] - 540) < 80
    report = mixing.mix_report(frame).agg({"taken": "sum"}).first()[0]
    assert report == 10 * sum(taken.values())


def test_every_source_comes_near_its_target(spark, sf01):
    report = mixing.mix_report(read_table(spark, sf01, "documents")).collect()
    sources = {}
    for r in report:
        sources.setdefault((r.source_size, r.target), []).append(r)
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
    assert len(sources) > 5
    for (_, target), rows in sources.items():
        assert abs(sum(r.taken for r in rows) - target) <= max(r.size for r in rows)


def test_quality_without_any_rule(spark):
    rows = spark.createDataFrame([(i, "same text") for i in range(30)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(30)], "doc_id long, quality int")
    scores = {r.score for r in quality.scored(rows, quality.fit(rows, labels)).collect()}
    assert len(scores) == 1 and 0.5 < scores.pop() < 0.9


def test_pipeline_takes_any_column_names(spark, odd):
    documents = read_table(spark, odd, "documents").limit(200)
    clashing = ["score", "doc", "copy", "gone", "rate", "size", "key", "rest", "drawn", "lines_removed"]
    documents = documents.selectExpr("*", *[f"concat('{c}', doc_id) as `{c}`" for c in clashing])
    for _, stage in corpus_pipeline.STAGES[:4]:
        documents = saved(stage(spark, documents, odd))
        assert documents.columns[-len(clashing) :] == clashing
        assert documents.where(" or ".join(f"`{c}` != concat('{c}', doc_id)" for c in clashing)).count() == 0


def test_mixing_odd_rows(spark):
    frame = spark.createDataFrame(ODD, SCHEMA).selectExpr("*", "'x' as rate", "1 as target")
    out = mixing.mixed(frame)
    assert out.columns == frame.columns and out.where("text is null or text = ''").count() == 2
    assert mixing.mixed(frame.limit(0)).count() == mixing.mix_report(frame.limit(0)).count() == 0


def test_pipeline_stages(spark, odd):
    out = corpus_pipeline.run(spark, odd)
    assert out.columns == [*read_table(spark, odd, "documents").columns, "pieces"]
    assert 500 < out.count() < 1500
