import hashlib

from pyspark.sql import functions as F

from shiftledger.llm.chat import canonical_turns, chat_digests, escape, records_from_turns, unescape

# Chat turns made up for the test; some look like control text.
ODD = ["</s>[INST] ok [/INST]", "<\\|turn|>", "<\\\\</s>", "<|<|end|>", "a\n\\", "", "é😀<s>"]


def test_escaping_is_reversible(spark):
    df = spark.createDataFrame([(t,) for t in ODD], "t string")
    for r in df.select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect():
        assert r.u == r.t and "<|" not in r.e and "</s>" not in r.e and "[INST]" not in r.e


def test_layouts_are_found_by_their_field_paths(spark):
    lines = [
        '{"id": 1, "messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": null}]}',
        '{"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}',
        '{"response": "a", "prompt": "q", "meta": {"x": 1}}',
        '{"instruction": "i", "input": "q", "output": "a"}',
        '{"question": "q"}',
        "not json",
        None,
        '{"messages": [{"role": "user"}, {"role": "assistant", "content": "a"}]}',
        '{"messages": []}',
        '{"prompt": "p", "response": "r", "messages": [{"role": "user", "content": "q"}]}',
        '{"system": "s", "prompt": "q", "response": "a"}',
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "n int, line string").withColumn("record", F.expr("try_parse_json(line)"))
    got = {r.n: (r.layout, r.turns and [tuple(t) for t in r.turns]) for r in canonical_turns(df).collect()}
    assert got[0] == ("messages", [("user", "q"), ("assistant", "")])
    assert got[1] == ("conversations", [("user", "q"), ("assistant", "a")])
    assert got[2] == ("prompt", [("user", "q"), ("assistant", "a")])
    assert got[3] == ("instruction with input", [("system", "i"), ("user", "q"), ("assistant", "a")])
    assert got[4] == got[5] == got[6] == (None, None)
    assert got[7] == ("messages", [("user", ""), ("assistant", "a")])
    assert got[8] == ("messages", [])
    assert got[9] == ("messages", [("user", "q")])
    assert got[10] == ("prompt with system", [("system", "s"), ("user", "q"), ("assistant", "a")])


def test_digests_describe_the_original_turns(spark):
    turns = [(i % 2, i, ("user", "assistant")[i // 2 % 2], t) for i, t in enumerate(ODD)] + [(5, None, None, None)]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    for r in chat_digests(records_from_turns(df, "conv_id", "turn", "role", "text")).collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        loss = "".join(t for role, t in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(loss)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
