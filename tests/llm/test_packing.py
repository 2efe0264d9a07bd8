import os
import struct

from tokenizers import Tokenizer

from shiftledger.llm.packing import pack_block, pack_documents
from shiftledger.llm.tokens import WordTokenizer

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_the_library_on_odd_and_stored_texts(spark, small_dir):
    texts = [r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    # made up for the test: control strings, final sigma, separators, combining marks
    texts += ["", " ", "a<|endoftext|>b", "ΟΔΟΣ ΣΑΣ.", "x\x1cy\x85z w", "é É ́", "it's 12,5€ I'LL İ", "_a_b"]
    library, own = Tokenizer.from_file(FILE), WordTokenizer(open(FILE).read(), cached_words=50)
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == struct.pack(f"<{len(ids)}I", *ids), text[:80]


def test_block_places_every_token_once_within_capacity():
    lengths = [5, 10, 25, 1, 1, 9, 9, 9, 3, 10]
    pieces = list(pack_block(lengths, 10))
    for doc, length in enumerate(lengths):
        own = sorted((start, n) for d, start, n, _, _ in pieces if d == doc)
        assert [start for start, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) == length
    sequences = {}
    for _, _, n, sequence, offset in pieces:
        sequences.setdefault(sequence, []).append((offset, n))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 10
    assert len(sequences) == -(-sum(lengths) // 10)


def test_pack_documents_gives_back_every_text(spark):
    rows = [(1, "one two", "x"), (2, None, "y"), (3, "", None), (4, "word " * 50, "z"), (4, "word " * 50, "z")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, offset string")
    pieces = pack_documents(df, FILE, end_id=1, capacity=16).collect()
    read = {}
    for p in sorted(pieces, key=lambda p: p.start):
        read.setdefault(p.doc_id, []).append(p.token_ids)
    library = Tokenizer.from_file(FILE)
    for doc, text, _ in rows[:3]:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert b"".join(read[doc]) == struct.pack(f"<{len(ids)}I", *ids)
    assert sum(p.length for p in pieces if p.doc_id == 4) == 2 * 51
    assert pack_documents(df.limit(0), FILE, end_id=1).count() == 0
