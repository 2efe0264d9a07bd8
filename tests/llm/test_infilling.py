import hashlib
import re

import numpy as np
import pytest

from shiftledger.llm.infilling import Bitmap, Boundaries, Listed, Runs, container, infill, infilled_documents, line_boundaries, restored


def test_each_kind_of_container_selects_like_a_list():
    rng = np.random.default_rng(3)
    cases = {
        Listed: np.sort(rng.choice(65536, 900, replace=False)),
        Bitmap: np.sort(rng.choice(65536, 30_000, replace=False)),
        Runs: np.concatenate([np.arange(5, 4000), np.arange(9000, 9003), np.arange(65000, 65536)]),
    }
    for kind, offsets in cases.items():
        made = container(offsets)
        assert type(made) is kind
        assert [made.select(i) for i in range(len(offsets))] == offsets.tolist()


def test_boundaries_span_containers():
    offsets = np.unique(np.concatenate([[0], np.arange(65530, 70000), np.arange(200_000, 400_000, 3)]))
    made = Boundaries(offsets)
    assert len(made) == len(offsets)
    assert [made.select(i) for i in range(len(offsets))] == offsets.tolist()


@pytest.mark.parametrize("text", ["", "\n", "a", "a\n", "\n\nb", "é\n😀x\r\n\n", "line\n" * 20_000 + "end"])
def test_line_boundaries_follow_the_lines(text):
    ends = [0]
    for line in re.findall(r"[^\n]*\n|[^\n]+", text):
        ends.append(ends[-1] + len(line))
    made = line_boundaries(text)
    assert [made.select(i) for i in range(len(made))] == ends


def expected(doc_id, text):
    """The example of a text, made line by line."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    form = "spm" if h4 % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(lines), form, len(prefix), len(middle), output


def test_documents_equal_a_line_by_line_version(spark, data_root):
    for folder in ("odd", "sf0.001"):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
        found = infilled_documents(spark, f"{data_root}/{folder}").collect()
        assert len(found) == len(texts)
        for r in found:
            n, form, prefix, middle, output = expected(r.doc_id, texts[r.doc_id])
            assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
            assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
            assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_odd_rows_and_settings(spark):
    # made up for the test: marks inside texts, NULLs, repeated rows, columns with clashing names
    rows = [(1, "a\nb<P>", "x"), (2, None, "y"), (None, "a\nb\n", None), (3, "", "z"), (4, "<\n>S<\nP>", ""), (4, "<\n>S<\nP>", "")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, output string")
    made = infill(df).collect()
    assert sorted(map(tuple, made), key=str) == sorted(
        ((i, n, form, p, None if p is None else p + m, out) for i, t, _ in rows for n, form, p, m, out in [expected(i, t)]), key=str
    )
    assert {r.form for r in infill(df, infilled_percent=0).collect()} == {"plain"}
    back = infill(df, suffix_first_percent=0)
    assert {r.form for r in back.collect()} == {"plain", "psm"}
    texts = [r[0] for r in back.select(restored(back.output, back.form)).collect()]
    assert sorted(texts) == sorted(t or "" for _, t, _ in rows)
    assert infill(df.limit(0)).count() == 0
