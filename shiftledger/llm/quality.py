"""Judging document quality from the text and from the site it comes from.

A classifier turns a text's words, pairs of neighbouring words and look into
evidence.  Its mean over a host, and over each path of the host, tells how good
the site is; sites with few documents are shrunk towards their host, and hosts
towards the whole corpus, by as much as such sites are found to differ
(empirical Bayes).
"""

import string
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.fitting import Logistic
from shiftledger.llm.groups import join_groups
from shiftledger.session import materialize
from shiftledger.sources.tables import read_table

TERMS = 1 << 16  # slots that words and pairs are hashed to
_UPPER, _DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
_PLAIN = (string.ascii_letters + string.digits + string.whitespace + ".,;:'\"?-()").encode() + bytes(range(128, 256))


def look(text: str) -> tuple[float, ...]:
    """What the classifier sees of a text: shares of symbols, capitals, digits and repeated words, and lengths."""
    raw, words = text.encode(), text.split()
    size, count = max(1, len(raw)), max(1, len(words))
    return (
        len(raw.translate(None, _PLAIN)) / size,
        1 - len(raw.translate(None, _UPPER)) / size if raw else 0.0,
        1 - len(raw.translate(None, _DIGITS)) / size if raw else 0.0,
        sum(map(eq, words, words[1:])) / count,
        np.log1p(len(words)),
        size / count if size < 50 * count else 50.0,
    )


def shrink(groups: DataFrame, prior: Column) -> DataFrame:
    """Add ``posterior`` to groups with ``n`` documents of mean ``quality``.

    The prior counts as so many documents as make the spread of the groups'
    means, beyond what chance gives, most plausible.
    """
    chance = prior * (1 - prior)
    found = groups.agg(
        (F.sum(chance * F.col("n")) / F.sum("n")).alias("chance"),
        (F.sum((F.col("quality") - prior) ** 2 * F.col("n") - chance) / F.sum("n")).alias("spread"),
    ).first()
    strength = max(1.0, (found.chance or 0) / max(found.spread or 0, 1e-4) - 1)
    return groups.withColumn("posterior", (F.col("quality") * F.col("n") + prior * strength) / (F.col("n") + strength))


def log_odds(p: Column) -> Column:
    """Log odds of a probability, kept finite."""
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def clipped(odds: Column) -> Column:
    """Log odds between -30 and 30."""
    return F.greatest(F.lit(-30.0), F.least(F.lit(30.0), odds))


def terms(text: str) -> np.ndarray:
    """Slots of the distinct words and pairs of neighbouring words, by a hash."""
    words = text.lower().split()
    codes = {w: crc32(w.encode()) for w in set(words)}
    codes = np.array([codes[w] for w in words], dtype=np.uint64)
    pairs = (codes[:-1] * np.uint64(0x9E3779B1) + codes[1:]) >> np.uint64(13)
    return np.unique(np.concatenate([codes, pairs]) % np.uint64(TERMS)).astype(np.int32)


def learn_terms(sample: DataFrame) -> np.ndarray:
    """How much each slot speaks for good texts, learned for either ``half`` of the sample from the other."""

    @F.pandas_udf("array<int>")
    def slots(texts: pd.Series) -> pd.Series:
        return texts.map(terms)

    counts = lambda frame, *keys: frame.groupBy(*keys).agg(F.sum("label").alias("good"), F.count("*").alias("n")).collect()
    found, totals = np.zeros((2, 2, TERMS)), np.zeros((2, 2, 1))
    for r in counts(sample.select("half", "label", F.explode(slots("text")).alias("slot")), "half", "slot"):
        found[1 - r.half, :, r.slot] = r.n - r.good, r.good
    for r in counts(sample, "half"):
        totals[1 - r.half, :, 0] = r.n - r.good, r.good
    shares = np.log((found + 1) / (totals + 2))
    return shares[:, 1] - shares[:, 0]


def judge(
    df: DataFrame,
    labels: DataFrame,
    host_col: str = "source",
    path_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = 20_000,
    carry: str | None = None,
) -> DataFrame:
    """Probability that each document is good, and whether to keep it.

    ``labels`` gives 1 (good) or 0 for some ids; at most ``sample_rows`` of
    them, picked by a hash of the id, fit the text classifier and the weight
    of the site evidence.  Returns the column ``carry`` (by default the id),
    ``text_log_odds``, ``site_quality``, ``score`` and ``kept`` (a score of a
    half or more).  Carry a struct of all columns to filter documents without
    joining them to their verdicts.  NULL texts are empty and judged by their
    site alone but for their length; NULL hosts and paths are sites of their
    own; repeated rows are judged each, and of a repeated id one row teaches.
    Without labels every document is kept.
    """
    carry = carry or id_col
    site = lambda *c: F.xxhash64(*(F.coalesce(F.col(x).cast("string"), F.lit("\0")) for x in c))
    texts = df.select(
        F.col(carry).alias("row"),
        F.col(id_col).alias("id"),
        site(host_col).alias("host"),
        site(host_col, path_col).alias("path"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    picked = known.join(df.select(F.col(id_col).alias("id")), "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    picked = materialize(picked, "picked-labels")
    if picked.isEmpty():
        kept = df.select(F.col(carry), F.lit(0.0).alias("text_log_odds"), F.lit(0.5).alias("site_quality"))
        return kept.withColumns({"score": F.lit(0.5), "kept": F.lit(True)})
    sample = texts.join(F.broadcast(picked), "id").groupBy("id").agg(F.max(F.struct("label", "path", "text")).alias("own"))
    sample = sample.select((F.xxhash64("id", F.lit("half")) % 2 != 0).cast("int").alias("half"), "own.*")
    sample = materialize(sample, "labelled-documents")
    # good texts with their words in random order teach that order matters
    mixed = F.array_join(F.shuffle(F.split("text", r"\s+"), 0), " ")
    mixed = sample.where("label = 1").select("half", F.lit(0).alias("label"), F.lit(None).cast("bigint").alias("path"), mixed.alias("text"))
    shared = df.sparkSession.sparkContext.broadcast(learn_terms(materialize(sample.unionByName(mixed), "labelled-texts")))

    @F.pandas_udf("array<double>")
    def looks(texts: pd.Series) -> pd.Series:
        evidence = lambda slots: shared.value[:, slots].mean(axis=1) if len(slots) else np.zeros(2)
        return pd.Series([[*look(t), *evidence(terms(t))] for t in texts])

    def with_look(frame: DataFrame, term_evidence: Column) -> DataFrame:
        """Replace the text by its look, with one number for its terms at the end."""
        frame = frame.withColumn("all", looks("text")).drop("text")
        return frame.withColumn("look", F.concat(F.expr("slice(all, 1, size(all) - 2)"), F.array(term_evidence))).drop("all")

    first, second = F.element_at("all", -2), F.element_at("all", -1)
    sample = with_look(sample, F.when(F.col("half") == 0, first).otherwise(second))
    sample = materialize(sample.select("path", "label", "look"), "labelled-looks")
    seen = sample.select("look", "label").toArrow()
    text_model = Logistic(np.array(seen["look"].to_pylist()), seen["label"].to_numpy())
    weights = text_model.weights[1:] / text_model.scale
    start = float(text_model.weights[0] - weights @ text_model.mean)
    odds = clipped(sum((F.get("look", F.lit(i)) * float(w) for i, w in enumerate(weights)), F.lit(start)))

    rows = with_look(texts, (first + second) / 2)
    judged = materialize(rows.select("row", "host", "path", odds.alias("text_log_odds")), "text-evidence")
    good = 1 / (1 + F.exp(-F.col("text_log_odds")))
    paths = materialize(judged.groupBy("host", "path").agg(F.count("*").alias("n"), F.avg(good).alias("quality")), "paths")
    overall = paths.agg(F.sum(F.col("quality") * F.col("n")) / F.sum("n")).first()[0]
    hosts = paths.groupBy("host").agg((F.sum(F.col("quality") * F.col("n")) / F.sum("n")).alias("quality"), F.sum("n").alias("n"))
    hosts = shrink(hosts, F.lit(overall)).select("host", F.col("posterior").alias("host_quality"))
    sites = shrink(materialize(paths.join(hosts, "host"), "path-priors"), F.col("host_quality"))
    sites = materialize(sites.select("path", "n", F.col("posterior").alias("site_quality")), "path-quality")

    lift = log_odds(F.col("site_quality")) - log_odds(F.lit(overall))
    fitted = sample.join(sites, "path").select(odds.alias("text_log_odds"), lift.alias("lift"), "label").toArrow()
    both = Logistic(np.column_stack([fitted["text_log_odds"], fitted["lift"]]), fitted["label"].to_numpy())
    text_weight, site_weight = (float(w) for w in both.weights[1:] / both.scale)
    base = float(both.weights[0] - both.mean @ [text_weight, site_weight])
    total = F.col("text_log_odds") * text_weight + lift * max(0.0, site_weight) + base
    score = 1 / (1 + F.exp(-clipped(total)))
    return join_groups(judged.drop("host"), sites, "path", "n").select(
        F.col("row").alias(carry), "text_log_odds", "site_quality", score.alias("score"), (score >= 0.5).alias("kept")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, with ``source`` as host and the language section as path."""
    return judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
