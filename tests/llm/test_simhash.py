import random
import re

import pytest
import xxhash

from shiftledger.llm import simhash as sh
from shiftledger.llm.components import connected_components


def plain_fingerprint(text, width=3):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance=3):
    component = {p: p for p in prints}
    for p in prints:
        for q in prints:
            if component[p] != component[q] and (p ^ q).bit_count() <= distance:
                old, new = component[p], component[q]
                component = {k: new if c == old else c for k, c in component.items()}
    return {frozenset(k for k in component if component[k] == c) for c in component.values()}


def test_fingerprints_follow_the_definition():
    for text in ["", " \n", "One", "one two", "É One\x0btwo  THREE four\x85x", "a b c " * 30]:
        assert sh.simhash(text, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("block", [50_000, 40])
def test_links_connect_what_brute_force_connects(spark, block):
    rng = random.Random(5)
    flip = lambda p, n: p ^ sum(1 << b for b in rng.sample(range(64), n))
    prints = {0, 2**64 - 1}
    for centre in (rng.getrandbits(64) for _ in range(40)):
        prints |= {flip(centre, rng.randrange(8)) for _ in range(4)}
    dense = rng.getrandbits(64)
    prints |= {dense ^ rng.getrandbits(9) << 20 for _ in range(220)}  # one crowded node
    signed = lambda p: p - 2**64 if p >> 63 else p
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint bigint")
    found = connected_components(sh.linked_fingerprints(df, 3, block=block)).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.component, set()).add(r.node % 2**64)
    want = {g for g in plain_components(prints) if len(g) > 1}
    assert {frozenset(g) for g in groups.values()} == want
    assert all(c == min(map(signed, g)) for c, g in groups.items())


def test_groups_cover_every_row(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(7, text), (3, text.upper()), (9, text), (2, None), (5, ""), (8, "other words here"), (8, "other words here")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS fingerprint", "2 AS root")
    got = [(r.doc_id, r.fingerprint, r.component_id) for r in sh.near_duplicates(df).collect()]
    assert sorted(got) == sorted(
        (d, f"{plain_fingerprint(t or ''):016x}", {7: 3, 3: 3, 9: 3, 2: 2, 5: 2, 8: 8}[d]) for d, t in rows
    )
    assert sh.near_duplicates(df.limit(0)).count() == 0
