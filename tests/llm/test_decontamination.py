import random

from pyspark.sql import functions as F

from shiftledger.llm.decontamination import Pattern, drop_contaminated, find_items


def plain_distance(item, window):
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in window:
        new = [0]
        for i, p in enumerate(item, 1):
            new.append(min(new[-1] + 1, row[i] + 1, row[i - 1] + (p != c)))
        row = new
        best = min(best, row[-1])
    return best


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(3)
    for _ in range(300):
        item = "".join(rng.choices("abc", k=rng.randrange(1, 90)))
        window = "".join(rng.choices("abc", k=rng.randrange(0, 120)))
        assert Pattern(item, 0.1).best_match(window)[0] == plain_distance(item, window)


def test_edited_items_are_found_and_others_left_alone(spark):
    # passages made up for the test, some deliberately damaged
    rng = random.Random(1)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(n))
    item, other = words(30), words(25)
    edited = item[:40] + "X" + item[41:90] + item[92:]
    docs = [
        (1, words(200) + " " + item.upper().replace(" ", "\n ") + " " + words(50)),
        (2, words(90) + " " + edited),
        (3, words(300)),
        (4, item[: len(item) // 2]),
        (5, None),
        (6, ""),
        (7, f"{other} {item}"),
    ]
    df = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS item_id")
    benchmark = spark.createDataFrame([(10, item), (11, other), (12, None), (13, " ")], "item_id bigint, text string")
    want = {(1, 10, 0), (2, 10, 3), (7, 10, 0), (7, 11, 0)}
    for block in (5_000_000, 100):
        got = {(r.doc_id, r.item_id, r.edits) for r in find_items(df, benchmark, block_chars=block).collect()}
        assert got == want
    assert find_items(df, benchmark.limit(0)).count() == 0


def test_filtering_drops_just_the_rows_with_items(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    docs = docs.unionByName(docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("bigint"), "text": F.lit(None).cast("string")}))
    found = {r.doc_id for r in find_items(docs, items).collect()}
    for block_chars in (5_000_000, 2_000):  # one block of items, and several
        left = drop_contaminated(docs, items, block_chars=block_chars)
        assert left.columns == docs.columns
        assert {r.doc_id for r in left.collect()} == {r.doc_id for r in docs.collect()} - found
    assert found and drop_contaminated(docs, items.limit(0)).count() == docs.count()
