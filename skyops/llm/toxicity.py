"""Toxicity by weak supervision: many voters, a model of how good they are, and a linear classifier.

Voters are words and beginnings of words that labelled toxic documents use far more often than others. A
generative label model treats the true class as hidden: every voter fires with one chance on toxic and with
another on clean documents. Expectation maximisation estimates these accuracies; the given label is one more voter, right
with a fixed chance, which ties the hidden class to toxicity.
Voters that fire together more often than the classes explain are correlated; each voter's say is divided by
how many others it repeats. The model's posterior then labels the training documents, and logistic
regression on the voters learns to reproduce it. Scoring reads each whole text once.

Labels come only from the rows given for training, of which a bounded sample is used. Null and empty texts
have no votes and get the score of a text in which nothing fires. A null id stays null. Other columns are not
looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skyops.llm import blocks as B

FIT_ROWS, VOTERS, LEAST_DOCS, LEAST_ODDS = 20_000, 400, 5, 3.0
LENGTHS = (0, 4, 5, 6)  # a voter is a whole word (0) or its first so many bytes
SCORE_SCHEMA = "doc_id long, held_out boolean, score double, predicted int"
SEPARATES = np.ones(256, bool)
SEPARATES[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = False  # words are runs of letters


@dataclass
class Classifier:
    """Sorted keys of the voters, their weights, and the score's intercept, all in log odds."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(votes @ self.weights + self.bias, -30, 30)))


def candidates(block: B.Block) -> tuple[np.ndarray, np.ndarray]:
    """Every document's distinct possible votes: document and key of the word or beginning."""
    docs, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    base = 0
    for part in block.parts():
        data, starts, ends, begins = B.words(part, SEPARATES)
        sums, doc = B.running_hash(data), np.repeat(np.arange(part.ids.size), np.diff(begins)) + base
        for n in LENGTHS:
            long = ends - starts > n if n else ends > starts
            key = B.mix(B.hash_of(sums, starts[long], (starts + n if n else ends)[long]) + np.uint64(n))
            order = np.lexsort((key, doc[long]))
            key, at = key[order], doc[long][order]
            fresh = np.ones(key.size, bool)
            fresh[1:] = (key[1:] != key[:-1]) | (at[1:] != at[:-1])
            docs.append(at[fresh])
            keys.append(key[fresh])
        base += part.ids.size
    return np.concatenate(docs), np.concatenate(keys)


def votes(block: B.Block, keys: np.ndarray) -> np.ndarray:
    """Which of the voters (sorted keys) fire on which document."""
    doc, key = candidates(block)
    place = np.minimum(np.searchsorted(keys, key), max(keys.size - 1, 0))
    hit = keys[place] == key if keys.size else np.zeros(key.size, bool)
    out = np.zeros((block.ids.size, keys.size), bool)
    out[doc[hit], place[hit]] = True
    return out


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> Classifier:
    """Learn from labelled documents; of more than ``fit_rows`` labels those with the least hashes of their ids."""
    picked = labels.select(F.col(id_col), F.col(label_col).cast("long").alias("label")).dropna().orderBy(
        F.xxhash64(id_col), id_col, "label").limit(fit_rows)
    rows = B.computed(docs.select(id_col, F.col(text_col).cast("binary").alias("text")).join(
        F.broadcast(picked), id_col).select("label", "text"))

    def count(batches):
        for block in B.in_blocks(batches):
            doc, key = candidates(block)
            keys, which = np.unique(key, return_inverse=True)
            toxic = np.bincount(which, block.ids[doc] == 1, keys.size)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(toxic.astype(np.int64)),
                                              pa.array(np.bincount(which, minlength=keys.size) - toxic.astype(np.int64))],
                                             ["key", "toxic", "clean"])

    many = dict(rows.groupBy("label").count().collect())
    bad, good = many.get(1, 0), sum(n for k, n in many.items() if k != 1)
    if not bad or not good:
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), 5.0 if bad else -5.0)
    odds = F.log((F.col("toxic") + 0.5) / (bad + 1)) - F.log((F.col("clean") + 0.5) / (good + 1))
    terms = rows.mapInArrow(count, "key long, toxic long, clean long").groupBy("key").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    chosen = terms.where(F.col("toxic") >= LEAST_DOCS).withColumn("odds", odds).where(F.col("odds") >= LEAST_ODDS).orderBy(
        F.desc(F.col("odds") * F.log("toxic")), "key").limit(VOTERS).select("key").collect()
    keys = np.sort(np.array([r["key"] for r in chosen], np.int64).view(np.uint64))

    def vote(batches):
        for block in B.in_blocks(batches):
            fired = np.packbits(votes(block, keys), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(block.ids == 1), pa.array([f.tobytes() for f in fired], pa.binary())],
                                             ["label", "votes"])

    ballots = rows.mapInArrow(vote, "label boolean, votes binary").collect()
    fired = np.array([np.unpackbits(np.frombuffer(b["votes"], np.uint8), count=keys.size) for b in ballots])
    posterior = label_model(fired, np.array([b["label"] for b in ballots], np.float64))
    return Classifier(keys, *logistic(fired, posterior))


def pieces(fired: np.ndarray, size: int = 1000) -> Iterator[tuple[slice, np.ndarray]]:
    """Some rows at a time as floating-point numbers; all at once would take hundreds of megabytes."""
    for at in range(0, len(fired), size):
        yield slice(at, at + size), fired[at:at + size].astype(np.float64)


def label_model(fired: np.ndarray, label: np.ndarray, right: float = 0.98, rounds: int = 10) -> np.ndarray:
    """Posterior chance of the hidden class for each row, from its label and which voters fired."""
    posterior = np.where(label > 0, right, 1 - right)
    given = np.where(label > 0, 1, -1) * np.log(right / (1 - right))
    for _ in range(rounds):
        classes = np.stack([posterior, 1 - posterior])
        on = (sum(classes[:, rows] @ x for rows, x in pieces(fired)) + 0.1) / (classes.sum(1) + 1)[:, None]
        # What voters have in common beyond the class: correlation of what the class leaves unexplained.
        together = np.zeros((fired.shape[1], fired.shape[1]))
        for rows, x in pieces(fired):
            x -= classes[:, rows].T @ on
            together += x.T @ x / len(fired)
        spread = np.sqrt(np.diag(together)) + 1e-9
        together = np.clip(together / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(together, 1)
        say = 1 / np.where(together > 0.2, together, 0).sum(1)
        yes, no = say * np.log(on[0] / on[1]), say * np.log((1 - on[0]) / (1 - on[1]))
        odds = given + no.sum() + np.concatenate([x @ (yes - no) for _, x in pieces(fired)])
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def logistic(fired: np.ndarray, target: np.ndarray, penalty: float = 0.1, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on soft targets, by Newton's method."""
    keep = np.append(np.full(fired.shape[1], penalty), 1e-3)
    w = np.zeros(keep.size)
    for _ in range(rounds):
        slope, curve = keep * w, np.diag(keep)
        for rows, x in pieces(fired):
            x = np.column_stack([x, np.ones(len(x))])
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope += x.T @ (p - target[rows])
            curve += (x * (p * (1 - p) + 1e-6)[:, None]).T @ x
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def score(docs: DataFrame, model: Classifier, folds: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document."""

    def run(batches):
        for block in B.in_blocks(batches):
            scores = model.scores(votes(block, model.keys))
            held = [i != B.NO_ID and crc32(str(i).encode()) % folds == 0 for i in block.ids.tolist()]
            yield pa.RecordBatch.from_arrays([B.id_array(block.ids), pa.array(held, pa.bool_()), pa.array(scores),
                                              pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(run, SCORE_SCHEMA)


def keep_clean(docs: DataFrame, model: Classifier, text_col: str = "text") -> DataFrame:
    """The rows whose text is not toxic, with all their columns."""

    def run(batches):
        for batch in batches:
            texts = batch.column(text_col).cast(pa.binary())
            rows = pa.RecordBatch.from_arrays([pa.array(np.zeros(len(texts), np.int64)), texts], ["id", "text"])
            toxic = [model.scores(votes(block, model.keys)) >= 0.5 for block in B.in_blocks([rows])]
            yield batch.filter(pa.array(~np.concatenate([np.zeros(0, bool), *toxic])))

    return docs.mapInArrow(run, docs.schema)


def train(docs: DataFrame, labels: DataFrame, folds: int = 5) -> Classifier:
    """Fit on the labelled documents outside the held-out fold: CRC-32 of the id as text, modulo ``folds``, is 0."""
    return fit(docs, labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds != 0))
