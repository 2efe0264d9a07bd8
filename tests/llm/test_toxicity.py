import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from shiftledger.llm.toxicity import WINDOW, Field, Tagger, tag_toxicity, windows


def test_marginals_equal_the_sum_over_all_taggings():
    field = Field()
    field.emission = np.linspace(-2, 2, len(field.emission))
    field.transition = np.array([[0.5, -1.0], [-0.3, 0.8]])
    chain = np.array([[0, 3, 7, 2, 5, -1, -1]])
    total, toxic = 0.0, np.zeros(5)
    for tags in itertools.product((0, 1), repeat=5):
        score = sum(field.emission[c] * t for c, t in zip(chain[0], tags)) + sum(field.transition[a, b] for a, b in zip(tags, tags[1:]))
        total += np.exp(score)
        toxic += np.exp(score) * np.array(tags)
    assert np.allclose(field.marginals(chain)[0], np.r_[toxic / total, 0, 0])


def test_a_long_document_is_tagged_like_one_chain():
    field, rng = Field(), np.random.default_rng(3)
    field.emission = rng.normal(0, 2, len(field.emission))
    field.transition = np.array([[0.0, -2.0], [-3.0, 1.5]])
    texts = [rng.integers(0, len(field.emission), n) for n in (1, 5 * WINDOW + 7, WINDOW, 2 * WINDOW, 3)]
    tagger = Tagger([], [])
    tagger.field = field
    for own, sure in zip(texts, tagger.sureness([texts[0][:0], *texts])[1:], strict=True):
        assert np.allclose(sure, field.marginals(own[None, :])[0])


def test_the_field_finds_the_toxic_tokens_from_document_labels():
    # evidence 5 stands in every toxic document, 3 in all documents alike
    rng = np.random.default_rng(4)
    documents = [rng.choice([0, 3], 100) for _ in range(200)]
    toxic = np.arange(200) % 4 == 0
    for own in itertools.compress(documents, toxic):
        own[rng.integers(0, 100)] = 5
    chains = [windows(own) for own in documents]
    field = Field().fit(np.concatenate(chains), np.repeat(np.arange(200), 2), toxic)
    sure = field.marginals(np.array([[0, 3, 5, 3, 0]]))[0]
    assert sure[2] > 0.9 and sure[[0, 1, 3, 4]].max() < 0.1


def test_held_out_documents_are_told_apart_and_spans_marked(spark):
    rng = random.Random(2)
    bad = ["vexword", "grumblish", "snarkoid"]  # insults made up for the test
    docs, labels = [], []
    for i in range(400):
        words = ["".join(rng.choices("aeioulmnrst", k=rng.randrange(2, 7))) for _ in range(60)]
        toxic = int(i % 4 == 0)
        if toxic:
            for at in rng.sample(range(60), 3):
                words[at] = rng.choice(bad) + rng.choice(["", ",", "."])
        docs.append((i, " ".join(words), 0.5))
        labels.append((i, toxic))
    docs += [(900, None, 0.5), (901, "", 0.5), (902, "ok " * 5000, 0.5)]
    df = spark.createDataFrame(docs, "doc_id bigint, text string, score double")
    known = spark.createDataFrame(labels + [(5, None)], "doc_id bigint, toxic int")
    got = {r.doc_id: r for r in tag_toxicity(df, known, F.col("doc_id") % 5 != 0).collect()}
    assert len(got) == len(docs) and all(0 <= r.score <= 1 for r in got.values())
    held_out = [i for i in range(0, 400, 5)]
    assert sum((got[i].score >= 0.5) == (i % 4 == 0) for i in held_out) >= 0.95 * len(held_out)
    marked = {docs[i][1][s.start : s.end].strip(",.") for i in held_out for s in got[i].spans}
    assert marked and all(any(b in m for b in bad) for m in marked)
    assert all(got[i].score < 0.5 for i in (900, 901, 902))
    assert tag_toxicity(df.limit(0), known, F.lit(True)).count() == 0
    assert tag_toxicity(df, known.limit(0), F.lit(True)).where("score >= 0.5").count() == 0
