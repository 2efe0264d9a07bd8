"""Finding secrets in texts and telling live ones from copied examples.

A password that many owners have in their files is an example from some
tutorial; one that a single owner has is probably real.  Candidates are
therefore hashed and counted over the whole corpus by distinct repositories
and owners.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.groups import join_groups
from shiftledger.session import materialize
from shiftledger.sources.tables import read_table

# Kind, pattern, group that holds the secret, and its least length.
KINDS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
# Other strings that look random enough to be a key; reported only where one owner has them.
LOOSE = re.compile(r"[A-Za-z0-9+/_-]{24,}")
ORDER = {"assign": 0, "access": 1, "hex": 2, "loose": 3}


def looks_random(value: str, least_bits: float = 3.5) -> bool:
    """Letters and digits mixed, with at least ``least_bits`` of entropy per character."""
    if not (re.search("[0-9]", value) and re.search("[A-Za-z]", value)):
        return False
    shares = [n / len(value) for n in Counter(value).values()]
    return -sum(p * math.log2(p) for p in shares) >= least_bits


def candidates(text: str) -> list[tuple[str, int, int, bytes]]:
    """Kind, start, end and hash of the value of everything that may be a secret, by start and kind."""
    found = []
    for kind, pattern, group, least in KINDS:
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((kind, m.start(), m.end(), m[group]))
    sure = sorted((start, end) for _, start, end, _ in found)
    at = 0
    for m in LOOSE.finditer(text):
        while at < len(sure) and sure[at][1] <= m.start():
            at += 1
        if not (at < len(sure) and sure[at][0] < m.end()) and looks_random(m[0]):
            found.append(("loose", m.start(), m.end(), m[0]))
    found.sort(key=lambda f: (f[1], ORDER[f[0]]))
    return [(kind, start, end, hashlib.sha256(value.encode()).digest()) for kind, start, end, value in found]


def scan_secrets(
    df: DataFrame, repository_col: str, owner_col: str, id_col: str = "doc_id", text_col: str = "text", copied_owners: int = 3
) -> DataFrame:
    """Secrets of every whole text, judged by how the corpus shares them.

    Returns one row per input row: the id and ``secrets``, an array by start of
    ``kind``, ``start``, ``end`` (characters, end exclusive), ``owners``,
    ``repositories`` and ``live``: fewer than ``copied_owners`` owners have the
    value.  Strings that only look random are included where a single owner
    has them.  NULL texts hold nothing; NULL owners and repositories count as
    one each; repeated rows are reported each.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "value"), c)) for c in candidates(t)] for t in batch["text"]]
            yield batch.drop(columns="text").assign(row=range(row, row + len(batch)), found=found)
            row += len(batch)

    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = df.select(
        F.col(id_col).alias("id"), name(repository_col).alias("repository"), name(owner_col).alias("owner"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    schema = (
        f"id {df.schema[id_col].dataType.simpleString()}, repository string, owner string, row bigint, "
        "found array<struct<kind:string,start:int,end:int,value:binary>>"
    )
    scanned = materialize(rows.mapInPandas(scan, schema), "secret-candidates")
    single = materialize(scanned.select("row", "repository", "owner", F.inline("found")), "secret-candidates")
    by_repository = single.groupBy("value", "owner", "repository").agg(F.count("*").alias("uses"))
    by_owner = by_repository.groupBy("value", "owner").agg(F.count("*").alias("repositories"), F.sum("uses").alias("uses"))
    shared = by_owner.groupBy("value").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories"), F.sum("uses").alias("uses")
    )
    judged = join_groups(single.drop("repository", "owner"), materialize(shared, "secret-owners"), "value", "uses")
    secret = F.struct(
        "start", F.element_at(F.create_map(*(F.lit(x) for kv in ORDER.items() for x in kv)), F.col("kind")).alias("rank"),
        "end", "kind", "owners", "repositories", (F.col("owners") < copied_owners).alias("live"),
    )
    kept = judged.where("kind <> 'loose' OR owners = 1").groupBy("row").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    none = F.array().cast(kept.schema["secrets"].dataType)
    return scanned.select("row", "id").join(kept, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("secrets", none).alias("secrets")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, each document being a repository of its source."""
    found = scan_secrets(read_table(spark, data_dir, "documents"), repository_col="doc_id", owner_col="source")
    certain = F.filter("secrets", lambda s: s.kind != "loose")
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    number = lambda condition: F.size(F.filter("secrets", condition)).cast("bigint")
    return found.select(
        "doc_id",
        number(lambda s: s.kind == "assign").alias("n_assign"),
        number(lambda s: s.kind == "access").alias("n_access"),
        number(lambda s: s.kind == "hex").alias("n_hex"),
        F.sha2(listed(certain), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        number(lambda s: s.live).alias("n_live"),
        number(lambda s: ~s.live).alias("n_copied"),
    )
