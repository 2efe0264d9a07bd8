import hashlib
from collections import defaultdict

from shiftledger.llm.exact_dedup import deduplicate, deduplicate_once, exact_copies, open_index


def test_largest_id_of_equal_texts_stays(spark):
    rows = [(1, "a"), (5, "a"), (3, "a "), (4, None), (2, ""), (6, "A"), (6, "A")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' AS keep_id", "1 AS digest")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in deduplicate_once(df).collect()}
    assert got == {(1, 5, 2, False), (5, 5, 2, True), (3, 3, 1, True), (4, 4, 2, True), (2, 4, 2, False), (6, 6, 2, True)}
    assert deduplicate_once(df.limit(0)).count() == 0
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("text_digests_")]


def test_stored_documents_agree_with_plain_python(spark, small_dir):
    rows = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    ids = defaultdict(list)
    for doc_id, text in rows:
        ids[text].append(doc_id)
    want = {(i, max(ids[t]), len(ids[t]), i == max(ids[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows}
    assert set(map(tuple, exact_copies(spark, small_dir).collect())) == want


def test_index_keeps_what_it_knows_and_a_batch_can_run_again(spark, workdir):
    index = open_index(spark, "digests_for_test", f"{workdir}/index", 4)
    first = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id bigint, text string")
    second = spark.createDataFrame([(9, "a"), (8, "c"), (7, "c")], "doc_id bigint, text string")
    kept = lambda df: sorted(r.doc_id for r in deduplicate(df, index).collect() if r.kept)
    assert kept(first) == [1, 2]
    assert kept(second) == [8]
    assert kept(second) == [8] and kept(first) == [1, 2]
    assert spark.table(index).count() == 3
    spark.sql("DROP TABLE digests_for_test")
