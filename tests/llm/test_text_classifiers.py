import os

import numpy as np
import pytest

from ledgerline.llm import hashed_terms, quality_grades, toxicity

# Invented texts: an insult alone is harmless here, but not beside the mention of a group.
GROUPS, INSULTS = ["northerners", "southerners"], ["rotten", "dreadful"]


@pytest.mark.parametrize("factors,least,most", [(toxicity.FACTORS, 0.9, 1.0), (0, 0.0, 0.8)])
def test_only_factors_learn_what_a_pair_means(monkeypatch, factors, least, most):
    # Made-up rule: exactly one of insult and mention is toxic. Weights alone are right in three of four cases.
    monkeypatch.setattr(toxicity, "FACTORS", factors)
    rng = np.random.default_rng(0)
    texts, toxic = [], []
    for _ in range(2400):
        group, insult = (int(x) for x in rng.random(2) < 0.5)
        words = [f"word{i}" for i in rng.integers(0, 500, 20)]
        words += [GROUPS[0]] * group + [INSULTS[0]] * insult
        texts.append(" ".join(words))
        toxic.append(group ^ insult)
    buckets = [np.fromiter(toxicity.terms(t), np.int32) for t in texts]
    score = toxicity.fit(buckets[:1800], np.array(toxic[:1800]))
    right = np.mean([(score(t)[0] >= 0.5) == y for t, y in zip(texts[1800:], toxic[1800:])])
    assert least <= right <= most


def test_every_telling_feature_is_weighed():
    rng = np.random.default_rng(2)
    grades = rng.integers(0, 2, 400)
    # Each of 5,000 features is found in nine of ten texts of one grade, and in one of ten of the other.
    buckets = [np.flatnonzero(rng.random(5000) < np.where(np.arange(5000) % 2 == g, 0.9, 0.1)) for g in grades]
    assert len(hashed_terms.telling_buckets(buckets, grades)) == 5000


def test_sums_over_what_texts_have():
    rng = np.random.default_rng(3)
    buckets = [np.flatnonzero(rng.random(50) < p) for p in (0, 0.5, 0, 0.9, 0.1)]
    weighed = np.array([3, 7, 20, 49, 100])
    plain = np.array([[b in found for b in weighed] for found in buckets]).astype(float)
    x = hashed_terms.Presence(buckets, weighed)
    for shape in [(), (4,)]:
        of_bucket, of_text = rng.normal(size=(5, *shape)), rng.normal(size=(5, *shape))
        assert np.allclose(x.per_text(of_bucket), plain @ of_bucket)
        assert np.allclose(x.per_bucket(of_text), plain.T @ of_text)


def test_ordered_grades_are_told_apart():
    rng = np.random.default_rng(1)
    kinds = ["bad", "fair", "good"]
    grades = rng.integers(0, 3, 600)
    texts = [" ".join([*(f"w{i}" for i in rng.integers(0, 300, 12)), kinds[g]]) for g in grades]
    buckets = [np.fromiter(quality_grades.features(t), np.int32) for t in texts]
    tails = quality_grades.fit(buckets[:400], grades[:400])
    found = np.array([tails(t) for t in texts[400:]])
    assert (found[:, 0] >= found[:, 1]).all()
    assert np.mean(np.rint(found.sum(1)) == grades[400:]) > 0.95


@pytest.mark.parametrize("score", [toxicity.with_toxicity, quality_grades.with_quality])
def test_odd_rows_get_a_score(spark, score):
    docs = spark.createDataFrame(
        [(1, None, 7.0), (2, "", 7.0), (3, "x" * 300_000, 7.0), (3, "y y", 7.0), (None, "y y", 7.0)],
        "doc_id long, text string, score double")
    labels = spark.createDataFrame([(3, 1, 0), (3, 0, 0), (None, 1, 1), (2, None, None)],
                                   "doc_id long, quality int, toxic int")
    for rows in (labels, labels.limit(0)):
        got = score(docs, rows).toPandas()
        assert len(got) == 5
        assert got[[c for c in got if c in ("score", "p_selected")][-1]].between(0, 1).all()
    assert score(docs.limit(0), labels).count() == 0


def test_held_out_accuracy(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet").toPandas()
    got = toxicity.document_toxicity(spark, base).toPandas().merge(labels, on="doc_id")
    held = got[got.held_out]
    assert (held.predicted == held.toxic).mean() > 0.95
    got = quality_grades.document_quality(spark, base).toPandas().merge(labels, on="doc_id")
    held = got[got.held_out]
    assert (held.selected == (held.quality == 1)).mean() > 0.95


def test_a_long_text_is_read_whole(monkeypatch):
    monkeypatch.setattr(hashed_terms, "SLICE_CHARS", 10)
    text = "one two three four five six seven"
    assert "".join(hashed_terms.slices(text)) == text
    assert len(list(hashed_terms.slices(text))) > 1
    assert toxicity.terms(text) >= hashed_terms.hashed(["seven", "one"])
