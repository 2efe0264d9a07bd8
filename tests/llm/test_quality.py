import random
from statistics import mean

from pyspark.sql import functions as F

from shiftledger.llm.quality import judge


def test_junk_is_rejected_and_clean_documents_stay(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    got = judge(docs, labels.where("doc_id % 3 <> 0")).join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    good = [r.kept for r in got if r.quality == 1]
    junk = [r.kept for r in got if r.quality == 0]
    assert sum(good) >= 0.98 * len(good) and sum(junk) <= 0.1 * len(junk)


def test_word_order_counts_and_columns_are_carried(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    good = docs.join(labels.where("quality = 1 AND doc_id % 3 = 0"), "doc_id").select(docs.columns)
    # made up for the test: the words of good documents in random order
    mixed = good.select((-F.col("doc_id")).alias("doc_id"), F.array_join(F.shuffle(F.split("text", r"\s+"), 1), " ").alias("text"), "lang", "source", "n_chars")
    both = docs.unionByName(mixed).withColumn("score", F.lit("theirs"))
    got = judge(both.withColumn("own", F.struct("*")), labels.where("doc_id % 3 <> 0"), carry="own").collect()
    odds = {r.own.doc_id: r.text_log_odds for r in got}
    assert len(got) == both.count() and all(r.own.score == "theirs" for r in got)
    pairs = [(odds[-i], odds[i]) for i in odds if i > 0 and -i in odds]
    assert mean(a < b for a, b in pairs) > 0.8


def test_small_sites_are_shrunk_and_odd_rows_have_a_result(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        junk = i % 2 == 0 if i < 200 else i % 10 == 0
        words = [rng.choice(["one", "two", "three", "four", "five", "six"]) for _ in range(40)]
        rows.append((i, "$$$ ".join(words) if junk else " ".join(words), "poor" if i < 200 else "fine", None, int(not junk)))
    odd = [(500, None, None, None, None), (501, "", "new", "x", None), (502, "one $$$ two", "new", "x", None)]
    df = spark.createDataFrame(rows + odd, "doc_id bigint, text string, source string, lang string, score int")
    labels = df.selectExpr("doc_id", "score AS quality")
    got = {r.doc_id: r for r in judge(df, labels).collect()}
    assert len(got) == len(rows) + 3 and all(0 <= r.score <= 1 for r in got.values())
    assert got[1].site_quality < 0.6 < got[201].site_quality
    assert got[1].site_quality < got[502].site_quality < got[201].site_quality
    assert judge(df.limit(0), labels).count() == 0
    assert judge(df, labels.limit(0)).where("kept").count() == len(rows) + 3
