from shiftledger.llm.secrets import candidates, scan_secrets

KEY = "AKIA" + "ABCDEFGH12345678"  # credentials here are made up for the test


def test_base_patterns_are_found_leftmost():
    text = f"é password: 'short' TOKEN=\"{'0a' * 20}\" api_key = secret: abcdefghij {KEY} AKIA12 ſecret=abcdefghijk"
    found = [(k, text[a:b]) for k, a, b, _ in candidates(text)]
    assert found == [
        ("assign", 'TOKEN="' + "0a" * 20),
        ("hex", "0a" * 20),
        ("access", KEY),
    ]


def test_values_of_many_owners_are_examples_and_others_live(spark):
    rows = [(i, f"password=tutorial99 {'x' * i}", f"r{i}", f"o{i % 4}") for i in range(8)]
    loose = "Zk3v9QwX7bN2mR5tY8uJ1pL6"
    rows += [(20, f"secret=onlymine77 {loose}", "r1", "o1"), (21, None, None, None), (22, "", "r", "o"), (22, "", "r", "o")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, repo string, owner string").selectExpr("*", "1 AS secrets")
    got = scan_secrets(df, "repo", "owner").collect()
    by_id = {r.doc_id: r.secrets for r in got}
    assert len(got) == len(rows)
    assert all([(s.owners, s.repositories, s.live) for s in by_id[i]] == [(4, 8, False)] for i in range(8))
    assert [(s.kind, s.live) for s in by_id[20]] == [("assign", True), ("loose", True)]
    assert by_id[21] == [] and by_id[22] == []
    assert scan_secrets(df.limit(0), "repo", "owner").count() == 0
