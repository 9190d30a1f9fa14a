"""Toxicity scores from weak supervision.

Voters are lexicon terms and word-beginning patterns, chosen on labelled documents, and
grouped into lexicons by the words they fire on together. A generative label model
with two classes estimates, by expectation maximisation over the voters' counts, how often
each voter fires in either class and how strongly voters depend on each other. Its
posterior labels then train a linear classifier on hashed word and word-beginning rates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from motorlens.llm.shingles import mix, text_chunks, word_hashes
from motorlens.session import materialize

MAX_LABELLED = 20_000  # labelled documents that the model learns from at most
BEGINNINGS = (4, 5, 6, 7, 8)  # lengths in bytes of the word beginnings that count as terms
MAX_TERMS = 1_024
LEAST_DOCUMENTS = 5  # toxic documents that a term must occur in
LEAST_RATIO = 4.0  # times more common in toxic documents
VOTERS = 64  # lexicons at most
PENALTIES = (1e-5, 1e-4, 1e-3)  # of the classifier; chosen on labelled rows left out in turn
FOLDS = 3

# UTF-8 bytes outside words: ASCII other than letters, digits and the apostrophe.
_SEPARATORS = np.ones(256, dtype=bool)
_SEPARATORS[0x80:] = False
_SEPARATORS[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789'"]] = False


@dataclass(frozen=True)
class ToxicityModel:
    """Term hashes in ascending order, the weight of each, and the classifier's constants."""

    terms: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words and word beginnings (rows: words, columns: kinds of term; 0: none),
    the text of each word, and the words of each text."""
    words, at, starts, ends = word_hashes(data, offsets, _SEPARATORS)
    counts = np.diff(at)
    out = np.zeros((len(words), 1 + len(BEGINNINGS)), dtype=np.uint64)
    out[:, 0] = words
    data = data[int(offsets[0]) : int(offsets[-1])]
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    running = np.zeros(len(words), dtype=np.uint64)
    long_enough = ends - starts
    for k in range(max(BEGINNINGS)):
        here = long_enough > k
        running[here] = running[here] << np.uint64(8) | lower[starts[here] + k]
        if k + 1 in BEGINNINGS:
            out[here, 1 + BEGINNINGS.index(k + 1)] = mix(running[here] + np.uint64(k + 1))
    return out, np.repeat(np.arange(len(counts)), counts), counts


def _term_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Each text's distinct terms in ascending order, how often each occurs, and its words.
    Callers go through the texts again rather than hold the terms of all of them."""
    for _, _, data, offsets in text_chunks(texts):
        terms, _, counts = _terms(data, offsets)
        for part in np.split(terms, np.cumsum(counts)[:-1]):
            yield *np.unique(part[part > 0], return_counts=True), len(part)


def _find(terms: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which terms are in a sorted list, and the places of those."""
    at = np.searchsorted(among, terms)
    hit = at < len(among)
    hit[hit] = among[at[hit]] == terms[hit]
    return hit, at[hit]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and how many other texts of some batches each term occurs."""
    for batch in batches:
        labels = batch.column(1).to_numpy()
        used = [found for found, _, _ in _term_counts(batch.column(0))]
        terms, place = np.unique(np.concatenate(used), return_inverse=True)
        toxic = np.bincount(place, weights=np.repeat(labels == 1, [len(x) for x in used]), minlength=len(terms)).astype(np.int64)
        every = np.bincount(place, minlength=len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(toxic), pa.array(every - toxic)], names=["term", "there", "away"])


def _choose_terms(sample: DataFrame, toxic: int, other: int) -> np.ndarray:
    """Hashes, in ascending order, of the terms that are far more common in toxic texts than in
    others, the clearest MAX_TERMS of them."""
    counts = sample.select("text", "label").mapInArrow(_document_counts, "term long, there long, away long").groupBy("term").agg(F.sum("there").alias("there"), F.sum("away").alias("away"))
    ratio = (F.col("there") + 0.5) / (toxic + 1) / ((F.col("away") + 0.5) / (other + 1))
    clear = counts.where((F.col("there") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO)).orderBy(F.desc(F.col("there") * F.log(ratio)), "term")
    return np.sort(clear.limit(MAX_TERMS).select("term").toArrow()["term"].to_numpy().view(np.uint64))


def _chosen_counts(chosen: np.ndarray):
    """How often the chosen terms occur in each text: their places in the list and the counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, times, words = [], [], []
            for used, often, length in _term_counts(batch.column(0)):
                hit, at = _find(used, chosen)
                places.append(at)
                times.append(often[hit])
                words.append(length)
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in places])]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0), *x]).astype(np.int64))) for x in (places, times)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(words, pa.int64()), *lists], names=["label", "words", "places", "times"])

    return run


def _group_voters(fires: np.ndarray) -> np.ndarray:
    """The voter of each term: a term joins the earlier voter it fires with most often, or
    leads a new one while there is room."""
    leaders: list[int] = []
    voter = np.zeros(fires.shape[1], dtype=int)
    for t in range(fires.shape[1]):
        together = [(fires[:, t] & fires[:, k]).sum() / max(1, min(fires[:, t].sum(), fires[:, k].sum())) for k in leaders]
        if len(leaders) < VOTERS and (not together or max(together) < 0.6):
            leaders.append(t)
            voter[t] = len(leaders) - 1
        else:
            voter[t] = int(np.argmax(together))
    return voter


def label_posteriors(votes: np.ndarray, labels: np.ndarray, trust: float = 0.9, steps: int = 50) -> np.ndarray:
    """The generative model's probability that each document is toxic.

    ``votes`` holds each voter's choice per document: 0 for silence, then levels of rising
    support. Voter accuracies are the levels' rates in each class. Voters that fire together
    more than their classes explain share one voice: each log ratio is divided by the sum of
    the voter's correlations within a class. Given labels enter as one more voter that is
    right with probability ``trust``.
    """
    levels = int(votes.max(initial=0)) + 1
    choice = np.stack([votes == k for k in range(levels)], axis=2).astype(float)
    toxic = np.where(labels == 1, trust, 1 - trust)
    prior_odds = np.log(toxic / (1 - toxic))
    for _ in range(steps):
        weight = np.stack([1 - toxic, toxic])
        rates = (np.einsum("cd,dvk->cvk", weight, choice) + 0.1) / (weight.sum(axis=1)[:, None, None] + 0.1 * levels)
        centred = votes - np.einsum("cd,cv->dv", weight, (rates * np.arange(levels)).sum(axis=2))
        spread = np.sqrt((centred**2).mean(axis=0)) + 1e-9
        together = np.clip((centred.T @ centred) / len(votes) / np.outer(spread, spread), 0, 1)
        voice = 1 / np.maximum(1, together.sum(axis=1))
        odds = prior_odds + np.einsum("dvk,vk->d", choice, np.log(rates[1] / rates[0]) * voice[:, None])
        after = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(after - toxic).max() < 1e-6:
            break
        toxic = after
    return toxic


def _fit_linear(features: np.ndarray, target: np.ndarray, penalty: float, steps: int = 300) -> np.ndarray:
    """Logistic regression on soft labels by accelerated gradient steps; the last weight is
    the constant."""
    x = np.ones((len(features), features.shape[1] + 1), dtype=np.float32)
    scaled = x[:, :-1]  # filled in place: the features take most of the driver's memory
    np.square(features, out=scaled)
    scale = np.sqrt(scaled.mean(axis=0)) + 1e-6
    np.divide(features, scale, out=scaled)
    top = np.ones(x.shape[1], dtype=np.float32)
    for _ in range(20):  # power iteration: the largest curvature sets the step
        top = x.T @ (x @ top)
        top /= np.linalg.norm(top)
    step = 3.5 / (np.linalg.norm(x @ top) ** 2 / len(x) + 4 * penalty)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        after = ahead - step * (x.T @ (p - target).astype(np.float32) / len(x) + penalty * np.append(ahead[:-1], 0).astype(np.float32))
        w, ahead = after, after + np.float32(k / (k + 3)) * (after - w)
    return w.astype(float) / np.append(scale, 1)


def _best_penalty(features: np.ndarray, target: np.ndarray, labels: np.ndarray) -> float:
    """The penalty whose classifiers predict left-out labelled rows best, in three folds."""
    fold, loss = np.arange(len(labels)) % FOLDS, dict.fromkeys(PENALTIES, 0.0)
    for k in range(FOLDS):
        for penalty in PENALTIES:
            w = _fit_linear(features[fold != k], target[fold != k], penalty, steps=100)
            z = features[fold == k] @ w[:-1] + w[-1]
            loss[penalty] += np.logaddexp(0, np.where(labels[fold == k] == 1, -z, z)).sum()
    return min(PENALTIES, key=loss.get)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", at_most: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks, at most ``at_most`` rows of it, chosen by
    a hash of the id.

    The chosen ids and labels, a table of proven size, are sent to the documents. Texts stay on
    the executors; the driver gets the chosen terms and their counts in each document. Labels
    that are null are left out, as are ids without a document; null texts are empty. Without
    toxic examples, or without terms that mark them, the model scores everything near 0.
    """
    marked = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen_rows = F.broadcast(marked.orderBy(F.xxhash64("id"), "id", "label").limit(at_most))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen_rows, "id")
    sample = materialize(rows.select("id", "text", "label"), "labelled-texts")
    sizes = {r["label"] == 1: r["count"] for r in sample.groupBy("label").count().collect()}
    chosen = _choose_terms(sample, sizes.get(True, 0), sizes.get(False, 0)) if sizes.get(True) else np.zeros(0, np.uint64)
    if not len(chosen):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, -5.0)
    counts = sample.select("text", "label").mapInArrow(_chosen_counts(chosen), "label int, words long, places array<long>, times array<long>").toArrow().combine_chunks()
    marks, lengths = (counts[c].to_numpy() for c in ("label", "words"))
    places = counts["places"].combine_chunks()
    row = np.repeat(np.arange(len(marks)), places.value_lengths().to_numpy())
    features = np.zeros((len(marks), len(chosen) + 1), dtype=np.float32)
    rates = features[:, :-1]
    rates[row, places.flatten().to_numpy()] = counts["times"].combine_chunks().flatten().to_numpy()
    voter = _group_voters(rates > 0)
    hits = np.stack([rates[:, voter == v].sum(axis=1) for v in range(voter.max() + 1)], axis=1)
    share = hits / np.maximum(lengths, 20)[:, None]
    votes = (hits > 0).astype(int) + (share >= 0.005) + (share >= 0.02)
    posterior = label_posteriors(votes, marks)
    rates /= np.sqrt(np.maximum(lengths, 20))[:, None]
    features[:, -1] = np.log1p(lengths).astype(np.float32) / 10
    w = _fit_linear(features, posterior, _best_penalty(features, posterior, marks))
    return ToxicityModel(chosen, w[:-2], float(w[-2]), float(w[-1]))


def text_scores(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Scores of whole texts, each word counted once per kind of term."""
    out = []
    for first, end, data, offsets in text_chunks(texts):
        terms, text, counts = _terms(data, offsets)
        total = np.zeros(end - first)
        for kind in range(terms.shape[1]) if len(model.terms) else ():
            at = np.minimum(np.searchsorted(model.terms, terms[:, kind]), len(model.terms) - 1)
            hit = model.terms[at] == terms[:, kind]
            total += np.bincount(text[hit], weights=model.weights[at[hit]], minlength=end - first)
        z = total / np.sqrt(np.maximum(counts, 20)) + model.length_weight * np.log1p(counts) / 10 + model.bias
        out.append(1 / (1 + np.exp(-np.clip(z, -30, 30))))
    return np.concatenate(out) if out else np.zeros(0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the score of every row; a higher score means toxic text is likelier.

    Null and empty texts get the score of a text without toxic terms. Repeated rows and null
    ids are scored like others. A column that already has the score's name is replaced.
    """
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)
    names = [*docs.columns, score_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text_scores(model, batch.column(at)))], names=names)

    return docs.mapInArrow(run, StructType([*docs.schema, StructField(score_col, DoubleType())]))
