"""Tagging toxic spans with a linear-chain conditional random field.

Documents are labelled as a whole.  Words, and beginnings of words, that
labelled toxic documents use far more than clean ones are evidence.  The field
learns from it which tokens are toxic: none in a clean document, at least one in
a toxic one, and nothing more is told.  It tags every token in the light of its
whole document.  A document's score comes from the marginal probabilities of its
tokens.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.fitting import Logistic
from shiftledger.sources.tables import read_table

WINDOW = 64  # tokens of one chain; a document's chains pass messages to each other
CHARS_AT_ONCE = 1_000_000
LEVELS = np.array([0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 4.0])  # steps of a word's evidence
STEPS = len(LEVELS) + 1
STARTS = range(4, 11)  # lengths of word beginnings that carry evidence
_EDGES = re.compile(r"^\W+|\W+$")


def traits(token: str) -> set[str]:
    """The word in lower case without outer punctuation, and its beginnings (written with a hyphen)."""
    word = _EDGES.sub("", token.lower())
    return {word} | {word[:k] + "-" for k in STARTS if len(word) >= k} if word else set()


class Uses:
    """How often labelled toxic and clean documents use every trait."""

    def __init__(self):
        self.tokens, self.totals, self.documents = (Counter(), Counter()), [1, 1], Counter()

    def add(self, words: list[str], toxic: int) -> None:
        own = Counter()
        for word, n in Counter(words).items():
            for trait in traits(word):
                own[trait] += 1 + np.log(n)  # repeats within a document tell less and less
        self.tokens[toxic].update(own)
        self.totals[toxic] += len(words)
        if toxic:
            self.documents.update(own.keys())

    def join(self, other: "Uses") -> None:
        for own, added in zip((*self.tokens, self.documents), (*other.tokens, other.documents)):
            own.update(added)
        self.totals = [a + b for a, b in zip(self.totals, other.totals)]

    def evidence(self, least_documents: int = 3) -> dict[str, float]:
        """Traits that toxic documents use more, with the log of how much more often a token has them.

        One standard error is taken off, so that rare words need a clearer difference.
        """
        clean, toxic = self.tokens
        share = self.totals[1] / self.totals[0]
        weights = {}
        for trait, n in self.documents.items():
            if n >= least_documents:
                a, b = toxic[trait] + 0.5, clean[trait] + 0.5
                weights[trait] = np.log(a / b / share) - np.sqrt(1 / a + 1 / b)
        return {t: float(w) for t, w in weights.items() if w > LEVELS[0] and self.documents[t] > 3 * share * clean[t]}


class Levels(dict):
    """Evidence of a token in one number: level of the whole word and of its strongest beginning; kept for tokens seen before."""

    def __init__(self, evidence: dict[str, float], most: int = 500_000):
        self.evidence, self.most = evidence, most

    def __missing__(self, token: str) -> int:
        if len(self) >= self.most:
            self.clear()
        best = [0.0, 0.0]
        for trait in traits(token):
            kind = trait.endswith("-")
            best[kind] = max(best[kind], self.evidence.get(trait, 0.0))
        word, beginning = np.searchsorted(LEVELS, best, side="right")
        self[token] = level = int(word * STEPS + beginning)
        return level


def windows(levels: np.ndarray) -> np.ndarray:
    """Chains of :data:`WINDOW` tokens, the last one filled up with -1."""
    rows = -(-len(levels) // WINDOW)
    return np.r_[levels, np.full(rows * WINDOW - len(levels), -1)].reshape(rows, WINDOW).astype(np.int64)


class Field:
    """A two-state chain: scores of the toxic state by a token's evidence, and of moves between the states.

    A document tagged all clean scores zero.
    """

    def __init__(self):
        self.emission = np.maximum.outer(np.arange(STEPS), np.arange(STEPS)).ravel() - 6.0
        self.transition = np.zeros((2, 2))

    def _toxic(self, chains: np.ndarray) -> np.ndarray:
        return np.where(chains >= 0, np.exp(self.emission[np.maximum(chains, 0)]), 1.0).T

    def borders(self, chains: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Messages that reach each chain from its document's chains before and after it.

        ``first`` marks the chains that start a document.
        """
        toxic, step, n = self._toxic(chains), np.exp(self.transition), len(chains)
        through = np.tile(np.eye(2), (n, 1, 1))
        for t in range(chains.shape[1]):
            own = through @ step if t else through.copy()
            own[..., 1] *= toxic[t][:, None]
            own /= own.sum(axis=(1, 2), keepdims=True)
            through = np.where(chains[:, t, None, None] >= 0, own, through)
        place = np.arange(n) - np.flatnonzero(first)[np.cumsum(first) - 1]
        later = np.split(np.argsort(place, kind="stable"), np.cumsum(np.bincount(place)))[1:-1]
        before, after = np.ones((n, 2)), np.ones((n, 2))
        for at in later:
            own = np.einsum("ni,nij->nj", before[at - 1], through[at - 1]) @ step
            before[at] = own / own.sum(axis=1, keepdims=True)
        for at in reversed(later):
            own = np.einsum("nij,nj->ni", through[at], after[at]) @ step.T
            after[at - 1] = own / own.sum(axis=1, keepdims=True)
        return before, after

    def forward_backward(self, chains: np.ndarray, before: np.ndarray | float = 1.0, after: np.ndarray | float = 1.0):
        """Messages along the chains, in both directions, and each token's toxic weight."""
        real, toxic, step = chains >= 0, self._toxic(chains), np.exp(self.transition)
        n, length = chains.shape
        ahead, behind = np.ones((length, n, 2)), np.ones((length, n, 2))
        behind[-1] = after
        for t in range(length):
            own = ahead[t - 1] @ step if t else np.ones((n, 2)) * before
            own[:, 1] *= toxic[t]
            ahead[t] = own / own.sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            own = behind[t + 1].copy()
            own[:, 1] *= toxic[t + 1]
            own = np.where(real[:, t + 1, None], own @ step.T, 1.0)
            behind[t] = own / own.sum(axis=1, keepdims=True)
        return ahead, behind, toxic

    def marginals(self, chains: np.ndarray, first: np.ndarray | None = None) -> np.ndarray:
        """Probability of the toxic state for every token; without ``first`` every chain is a document."""
        borders = () if first is None or not len(chains) else self.borders(chains, first)
        ahead, behind, _ = self.forward_backward(chains, *borders)
        both = ahead * behind
        return (both[..., 1] / both.sum(axis=2)).T * (chains >= 0)

    def fit(self, chains: np.ndarray, documents: np.ndarray, toxic: np.ndarray, rounds: int = 60, penalty: float = 1.0) -> "Field":
        """Climb the likelihood that toxic documents hold a toxic token and clean ones hold none.

        ``documents`` gives the document of each chain and ``toxic`` the label of
        each document.  The tags themselves stay hidden: toxic documents count
        with the tags expected of them, given that not all are clean.
        """
        # most chains hold no evidence at all: equal ones are computed once
        chains, same = np.unique(chains, axis=0, return_inverse=True)
        same, real = same.ravel(), chains >= 0
        repeats, linked = np.bincount(same), real.T[1:]
        for _ in range(rounds):
            ahead, behind, weight = self.forward_backward(chains)
            states = ahead * behind
            states /= states.sum(axis=2, keepdims=True)
            later = behind[1:].copy()
            later[..., 1] *= weight[1:]
            pairs = ahead[:-1, :, :, None] * np.exp(self.transition) * later[:, :, None, :]
            pairs = (pairs * (linked / pairs.sum(axis=(2, 3)))[..., None, None]).sum(axis=0)
            stay = later * np.exp(self.transition[0])
            stay = np.where(linked, stay[..., 0] / stay.sum(axis=2), 1.0)
            all_clean = np.log(states[0, :, 0]) + np.log(stay).sum(axis=0)
            all_clean = np.bincount(documents, weights=all_clean[same], minlength=len(toxic))
            share = toxic / -np.expm1(np.minimum(all_clean, -1e-9))
            told = np.bincount(same, weights=share[documents], minlength=len(repeats))
            # each step moves a score by the log ratio of the counts given the labels to those without them
            count = lambda times: np.bincount(chains[real], weights=(states[..., 1].T * times[:, None])[real], minlength=len(self.emission))
            moves = lambda times: np.einsum("nij,n->ij", pairs, times)
            self.emission += 0.5 * np.log((count(told) + penalty) / (count(repeats) + penalty))
            moved = 0.3 * np.log((moves(told) + penalty) / (moves(repeats) + penalty))
            moved[0, 0] = 0
            self.emission, self.transition = np.clip(self.emission, -12, 12), np.clip(self.transition + moved, -6, 6)
        return self


def summary(marginal: np.ndarray) -> tuple[float, float, float]:
    """A document's tokens in three numbers: expected toxic tokens, their share, and the surest one."""
    expected, most = float(marginal.sum()), float(marginal.max(initial=0.0))
    return np.log(expected + 1e-3), np.log((expected + 1e-2) / (marginal.size + 10)), np.log((most + 1e-4) / (1 - most + 1e-4))


class Tagger:
    """Evidence, field and document score, learned from labelled texts."""

    def __init__(self, texts: list[str], toxic: list[int]):
        toxic = np.array(toxic, dtype=int)
        tokens = [t.split() for t in texts]
        # evidence for one half comes from the other, so that chance finds don't look certain
        half = np.arange(len(texts)) % 2
        uses = Uses(), Uses()
        for words, label, side in zip(tokens, toxic, half):
            uses[side].add(words, label)
        known = [Levels(u.evidence()) for u in uses]
        levels = [np.array([known[1 - h][w] for w in words], dtype=np.int64) for words, h in zip(tokens, half)]
        self.field = Field()
        if texts:
            chains = [windows(own) for own in levels]
            self.field.fit(np.concatenate(chains), np.repeat(np.arange(len(texts)), [len(c) for c in chains]), toxic)
        facts = np.array([summary(own) for own in self.sureness(levels)] or [[0.0] * 3])
        self.document = Logistic(facts, toxic if texts else np.zeros(1))
        both = Uses()
        for side in uses:
            both.join(side)
        self.evidence = both.evidence()

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "levels"}

    def sureness(self, levels: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of being toxic for every token of the documents."""
        chains = [windows(own) for own in levels]
        if not chains:
            return []
        sizes = np.array([len(c) for c in chains])
        first = np.zeros(sizes.sum(), dtype=bool)
        first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        marginals = self.field.marginals(np.concatenate(chains), first).ravel()
        ends = np.cumsum(sizes) * WINDOW
        return [marginals[end - c.size : end - c.size + len(own)] for end, c, own in zip(ends, chains, levels)]

    def tag(self, texts: list[str]) -> list[tuple[float, list[dict]]]:
        """Score of every text, and start and end of its toxic spans in characters."""
        if "levels" not in self.__dict__:
            self.levels = Levels(self.evidence)
        levels = [np.fromiter(map(self.levels.__getitem__, t.split()), dtype=np.int64) for t in texts]
        facts, spans = [], []
        for text, sure in zip(texts, self.sureness(levels)):
            facts.append(summary(sure))
            spans.append(toxic_spans(text, sure >= 0.5) if (sure >= 0.5).any() else [])
        scores = 1 / (1 + np.exp(-self.document.log_odds(np.array(facts))))
        return list(zip(scores.tolist(), spans))


def toxic_spans(text: str, toxic: np.ndarray) -> list[dict]:
    """Runs of toxic tokens as character positions, end exclusive."""
    spans, before = [], False
    for match, hit in zip(re.finditer(r"\S+", text), toxic):
        if hit and before:
            spans[-1]["end"] = match.end()
        elif hit:
            spans.append({"start": match.start(), "end": match.end()})
        before = hit
    return spans


def tag_toxicity(
    df: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic", sample_rows: int = 4_000,
) -> DataFrame:
    """Score every whole text and mark its toxic spans.

    The field learns from at most ``sample_rows`` labelled rows where
    ``training`` holds, picked by a hash of the id.  Returns the id, ``score``
    (0 to 1) and ``spans``.  A NULL or empty text has no spans and scores as a
    text without evidence; repeated rows are scored each; without labels all
    scores are low.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), training.alias("training"))
    picked = known.join(rows.where("training").select("id"), "id").distinct().orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    sample = rows.join(F.broadcast(picked), "id").select("id", "text", "label").orderBy("id", "text").toArrow()
    tagger = df.sparkSession.sparkContext.broadcast(Tagger(sample["text"].to_pylist(), sample["label"].to_pylist()))

    def tag(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["text"].str.len().cumsum() // CHARS_AT_ONCE, sort=False):
                found = tagger.value.tag(list(part["text"]))
                yield pd.DataFrame({id_col: part["id"].to_numpy(), "score": [s for s, _ in found], "spans": [p for _, p in found]})

    schema = f"`{id_col}` {df.schema[id_col].dataType.simpleString()}, score double, spans array<struct<start:int,end:int>>"
    return rows.select("id", "text").mapInPandas(tag, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth, picked by a checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = tag_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
