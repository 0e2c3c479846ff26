"""Toxicity scores by weak supervision.

Many weak voters each react to one word beginning, or to its being repeated: a short lexicon of English insults,
and patterns mined from labelled rows, which also find words of other languages.  A
generative model of the votes estimates how accurate each voter is and discounts voters
that tend to fire together; its posterior labels train the linear classifier that scores
every text.  Labels are used for nothing else and never at scoring time.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from farelake.llm.textblocks import Words, byte_hasher, text_slices

INSULTS = ["idiot", "moron", "stupid", "loser", "pathetic", "worthless", "disgusting", "scum", "trash", "clown", "dumb", "filth"]
PREFIX_BYTES = (4, 6, 8)


@dataclass
class ToxicityModel:
    """Sorted hashes of the word beginnings that count, two weights for each (occurs, occurs again), and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _beginnings(data, offsets) -> tuple:
    """Hashes of the first 4, 6 and 8 bytes of all lower-cased words that have as many, and the text of each."""
    words = Words(data, offsets, lower=True)
    hasher, of = byte_hasher(words.data), np.repeat(np.arange(len(offsets) - 1), words.counts())
    found = []
    for size in PREFIX_BYTES:
        fits = words.ends - words.starts >= size
        found.append((hasher(words.starts[fits], words.starts[fits] + size), of[fits]))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def lexicon_hashes() -> np.ndarray:
    texts = [w.encode()[: max(s for s in PREFIX_BYTES if s <= len(w))] for w in INSULTS]
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    return byte_hasher(data)(np.append(0, ends[:-1]), ends)


def _counts(data, offsets, features: np.ndarray) -> tuple:
    """Text, feature number and occurrences of the features that texts have."""
    hashes, of = _beginnings(data, offsets)
    at = np.minimum(np.searchsorted(features, hashes), max(len(features) - 1, 0))
    hit = features[at] == hashes if len(features) else np.zeros(len(hashes), dtype=bool)
    pairs, number = np.unique(of[hit] * np.int64(len(features) + 1) + at[hit], return_counts=True)
    return pairs // (len(features) + 1), pairs % (len(features) + 1), number


def _strengths(number: np.ndarray) -> tuple:
    """What the classifier sees of a word beginning: that it occurs, and how often it does so again."""
    return np.minimum(number, 1), np.log(np.maximum(number, 1))


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                   most_rows: int = 20_000, most_voters: int = 400) -> ToxicityModel:
    """Fit on at most ``most_rows`` labelled rows, chosen by a hash of their doc_id.

    Documents with contradicting or no labels are left out.  Without toxic examples the
    voters of the lexicon alone decide.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).alias("label")).groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("other")).where("label = other and id is not null")
    known = known.orderBy(F.xxhash64("id"), "id").limit(most_rows).select("id", F.col("label").cast("int").alias("label"))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(known), "id").select("text", "label")

    def tally(batches):
        for batch, data, offsets in text_slices(batches):
            toxic = batch.column("label").to_numpy() > 0
            hashes, of = _beginnings(data, offsets)
            order = np.lexsort((of, hashes))
            hashes, of = hashes[order], of[order]
            same = np.append(False, (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1]))[: len(of)]
            second = same & ~np.append(False, same[:-1])[: len(of)]
            found, which = np.unique(hashes, return_inverse=True)
            sums = [np.bincount(which[x], w, len(found)).astype(np.int64)
                    for x in (~same, second) for w in (toxic[of[x]], np.ones(x.sum()))]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *map(pa.array, sums)], names=names)

    names = ["feature", "toxic", "texts", "toxic_again", "texts_again"]
    tallied = rows.mapInArrow(tally, ", ".join(f"{n} long" for n in names)).groupBy("feature").agg(*(F.sum(n).alias(n) for n in names[1:]))
    telling = "(toxic >= 4 and toxic >= 0.8 * texts) or (toxic_again >= 4 and toxic_again >= 0.8 * texts_again)"
    mined = tallied.where(telling).orderBy(F.desc("toxic"), "feature").limit(most_voters).collect()
    features = np.unique(np.concatenate([lexicon_hashes(), np.array([r.feature for r in mined], dtype=np.int64).view(np.uint64)]))

    def vote(batches):
        for batch, data, offsets in text_slices(batches):
            of, feature, number = _counts(data, offsets, features)
            bounds = np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.ListArray.from_arrays(pa.array(bounds), pa.array(feature.astype(np.int32))),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(number.astype(np.int32)))], names=["label", "features", "number"])

    votes = rows.mapInArrow(vote, "label int, features array<int>, number array<int>").toPandas()
    counts = np.zeros((len(votes) + 2 * len(features), len(features)))  # bounded by the two parameters
    for i, (f, n) in enumerate(zip(votes.features, votes.number)):
        counts[i, np.asarray(f, dtype=int)] = n
    # a toxic and an empty text per voter of the lexicon, so that it has a weight without examples too
    own = np.isin(features, lexicon_hashes()).astype(float)
    given = np.concatenate([votes.label.to_numpy(dtype=float), np.ones(len(own)), np.zeros(len(own))])
    counts[len(votes): len(votes) + len(own)] = 3 * np.eye(len(own))
    weight = np.concatenate([np.ones(len(votes)), own, own])
    posterior = label_model(np.column_stack([counts > 0, counts > 1]), given, weight)
    weights, bias = fit_linear(np.column_stack(_strengths(counts)), posterior, weight)
    return ToxicityModel(features, weights, bias)


def label_model(votes: np.ndarray, given: np.ndarray, weight: np.ndarray, trust: float = 0.95, steps: int = 10) -> np.ndarray:
    """Posterior probability that each row is toxic, by expectation maximisation over the votes.

    Voters have a firing rate in either class.  Those whose votes correlate within the
    classes share their evidence: each counts as one over the sum of its correlations.
    ``given`` labels are a prior of strength ``trust``.
    """
    prior = np.where(given > 0, trust, 1 - trust)
    posterior = prior.copy()
    for _ in range(steps):
        on, off = weight * posterior, weight * (1 - posterior)
        rate_on, rate_off = (on @ votes + 0.5) / (on.sum() + 1), (off @ votes + 0.05) / (off.sum() + 1)
        rest = (votes - np.outer(posterior, rate_on) - np.outer(1 - posterior, rate_off)) * np.sqrt(weight)[:, None]
        spread = np.sqrt((rest ** 2).sum(0)) + 1e-9
        together = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        share = 1 / np.maximum(together.sum(0), 1)
        evidence = votes @ (share * np.log(rate_on / rate_off)) + (1 - votes) @ (share * np.log((1 - rate_on) / (1 - rate_off)))
        posterior = 1 / (1 + np.exp(-np.clip(evidence + np.log(prior / (1 - prior)), -30, 30)))
    return posterior


def fit_linear(x: np.ndarray, target: np.ndarray, weight: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> tuple:
    """Logistic regression on soft labels by accelerated gradient steps; returns weights and bias."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ahead, total = np.zeros(x.shape[1]), np.zeros(x.shape[1]), max(weight.sum(), 1)
    rate = 4 / max(np.linalg.norm(x.T @ (x * weight[:, None]), 2) / total, 1e-9)
    for step in range(steps):
        off = weight * (1 / (1 + np.exp(-x @ ahead)) - target)
        new = ahead - rate * (x.T @ off / total + penalty * ahead)
        ahead, w = new + step / (step + 3) * (new - w), new
    return w[:-1], float(w[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``; only the text counts, and a null text scores like an empty one."""

    def run(batches):
        for batch, data, offsets in text_slices(batches):
            of, feature, number = _counts(data, offsets, model.features)
            once, again = _strengths(number)
            total = model.weights[feature] * once + model.weights[len(model.features) + feature] * again
            total = np.bincount(of, total, batch.num_rows) + model.bias
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-total)))], names=["doc_id", "score"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, "doc_id long, score double")
