from collections import Counter, defaultdict

from shiftledger.llm.sharding import assign_shards


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    rows = [(i, "x" * (i * 37 % 400) + str(i % 700), f"s{i % 7 % 3}", i % 11 or None) for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string, part bigint")
    got = assign_shards(df, 5, ["source", "part"], rows_per_numbering_task=50).collect()
    assert len(got) == 2000
    size, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[rows[r.doc_id][1]].add(r.shard)
    assert set(size) == set(range(5)) and max(size.values()) < 1.05 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_sources_with_a_common_beginning_split_like_others(spark):
    # 16 sources of equal weight: each fills one of 16 shards, whatever their names begin with
    for start in ("", "https://www."):
        rows = [(i, f"text {i:05}", f"{start}{chr(97 + i % 16)}.example") for i in range(4800)]
        df = spark.createDataFrame([*rows, (5000, None, None), (5001, "", None)], "doc_id bigint, text string, source string")
        homes, empty = defaultdict(Counter), set()
        for r in assign_shards(df, 16, ["source"]).collect():
            if r.doc_id < 5000:
                homes[r.doc_id % 16][r.shard] += 1
            else:
                empty.add(r.shard)
        assert all(max(c.values()) > 280 for c in homes.values())
        assert len(empty) == 1


def test_groups_that_fit_a_shard_stay_whole(spark):
    # 20 texts with 5 to 24 copies, the largest nearly half a shard, among many small ones
    rows = [(n * 100 + i, f"{n:03}" * 300, "s") for n in range(20) for i in range(n + 5)]
    rows += [(10_000 + i, f"{i:05}" * 20, "s") for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    texts, size, homes = {i: t for i, t, _ in rows}, Counter(), defaultdict(set)
    for r in assign_shards(df, 8, ["source"]).collect():
        size[r.shard] += r.size
        homes[texts[r.doc_id]].add(r.shard)
    assert all(len(h) == 1 for h in homes.values())
    assert len(size) == 8 and max(size.values()) < 1.05 * min(size.values())


def test_one_text_holding_most_rows_is_dealt_out(spark):
    rows = [(i, "same" if i % 3 else None, None) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    size = Counter()
    for r in assign_shards(df, 4, ["source"]).collect():
        size[r.shard] += r.size
    assert len(size) == 4 and max(size.values()) < 1.1 * min(size.values())
    assert assign_shards(df.limit(0), 4, ["source"]).count() == 0
