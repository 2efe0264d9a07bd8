import corpus_pipeline


def test_stages_keep_columns_and_packing_covers_what_is_left(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, small_dir), "test")
        assert docs.columns == columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[2] < left[1] < left[0] and left[-1] > 0
    assert docs.select("text").distinct().count() == left[-1]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_repeated_and_missing_ids_lose_no_text(spark, small_dir):
    prose = spark.read.parquet(f"{small_dir}/documents.parquet").where("n_chars > 400 AND lang = 'en'").orderBy("doc_id")
    first, second, third = (r.text for r in prose.select("text").distinct().orderBy("text").limit(3).collect())
    rows = [(1, first), (1, first), (1, second), (2, second), (None, third), (None, third), (3, ""), (4, None)]
    docs = spark.createDataFrame([(i, t, "en", "site", len(t or "")) for i, t in rows], prose.schema)
    exact, near = (stage for name, stage in corpus_pipeline.STAGES if name in ("exact deduplication", "near deduplication"))
    kept = exact(spark, docs, small_dir)
    found = {(r.doc_id, r.text) for r in kept.collect()}
    assert found == {(1, first), (2, second), (None, third), (4, None)} and kept.count() == 4
    assert near(spark, docs, small_dir).select("text").distinct().count() == 4


def test_stages_take_an_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0


def test_only_the_row_that_holds_an_item_goes(spark, small_dir):
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").first().text
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(1, f"before {item} after", "en", "site", 1), (1, "a text of its own", "en", "site", 1)], schema)
    leaks = dict(corpus_pipeline.STAGES)["benchmark decontamination"]
    assert [r.text for r in leaks(spark, docs, small_dir).collect()] == ["a text of its own"]
