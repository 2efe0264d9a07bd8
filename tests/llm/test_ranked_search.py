import math
import re
from collections import Counter

import numpy as np
import pytest

from shiftledger.llm import ranked_search
from shiftledger.llm.ranked_search import QueryPlan, best, documents_for_items, rank_documents, terms_of

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(documents, items, most=20):
    """Ranking from the formula, document by document and item by item."""
    counted = [(doc, Counter(terms), len(terms)) for doc, text in documents if (terms := plain_terms(text))]
    n_docs, n_terms = len(counted), sum(n for _, _, n in counted)
    holding = Counter(t for _, counts, _ in counted for t in counts)
    for item, text in items:
        rows = []
        for doc, counts, n in counted:
            m = 100 - 25 + (25 * n * n_docs) // n_terms
            score = 0
            for t in plain_terms(text):
                if tf := counts[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                    score += weight * ((1_000_000_000 * tf) // (1000 * tf + 12 * m))
            if score > 0:
                rows.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(rows)[:most], 1):
            yield item, rank, doc, -score


@pytest.mark.parametrize("text", ["", "A b-C_d É é\x7fx", "İ ß\n12a\x85b c", "\x00Z{}~q"])
def test_terms_follow_the_pattern(text):
    assert [t.decode() for t in terms_of(text)] == plain_terms(text)


def test_documents_equal_the_formula(spark, data_root):
    for folder in ("odd", "sf0.001"):
        read = lambda t: [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/{t}.parquet").collect()]
        documents, items = [r[:2] for r in read("documents")], read("benchmark")
        found = sorted(map(tuple, documents_for_items(spark, f"{data_root}/{folder}").collect()))
        assert found == sorted(expected(documents, items))


def test_shared_sets_save_additions_and_change_no_score(monkeypatch):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choice(words, 25)) for _ in range(40)] + ["w1 w1 w2", "", "w1 w1 w2"]
    for together in (1500, 7):
        monkeypatch.setattr(ranked_search, "MINED_TOGETHER", together)
        plan = QueryPlan(texts)
        impacts = rng.integers(0, 1 << 40, (len(plan.vocabulary), 9))
        plain = [sum((impacts[plan.vocabulary[t]] for t in terms_of(text)), np.zeros(9, dtype=np.int64)) for text in texts]
        assert (plan.scores(impacts) == np.stack(plain)).all()
        assert plan.additions() < sum(len(set(terms_of(t))) for t in texts)


def test_best_keeps_ties_by_id():
    found = best(np.array([1, 0, 1, 1]), np.array([5, 1, 5, 7]), np.array([9, 3, 2, 4]), 2)
    assert [x.tolist() for x in found] == [[0, 1, 1], [1, 7, 5], [3, 4, 2]]


def test_odd_rows_blocks_of_queries_and_ties(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "CELLS", 64)
    # made up for the test: equal documents, NULLs, an id twice, columns with clashing names
    rows = [(i, "same words here", "x") for i in range(30)] + [(None, "same words here", ""), (50, None, ""), (51, "", ""), (52, "?!", "")]
    rows += [(60, "rare words", None), (60, "rare words", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    items = [(1, "Same, same!"), (2, None), (3, "rare"), (3, "rare"), (4, "unknown"), (None, "words"), (5, "..")]
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    by_text = sorted(((d if d is not None else 1 << 63, t) for d, t, _ in rows), key=lambda r: r[0])
    want = sorted(expected(by_text, [(1, "same same"), (3, "rare"), (0, "words")], 40))
    for chars in (500_000, 4):
        found = rank_documents(df, asked, most=40, block_chars=chars).collect()
        assert sorted((r.item_id or 0, r.rank, 1 << 63 if r.doc_id is None else r.doc_id, r.score) for r in found) == want
    assert rank_documents(df.limit(0), asked).count() == 0
    assert rank_documents(df, asked.limit(0)).count() == 0
