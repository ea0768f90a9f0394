"""Masked pseudo-likelihood: how well each byte of a text fits between its neighbours.

A small network sees the two bytes before and the two after a masked one and
predicts it; a document's score is the sum of these conditional
log-probabilities.  Texts are read as UTF-8, so every character of every script
counts as itself.

Spark counts every window of all documents, so the network is trained on the
whole corpus in condensed form: each group of windows trains a copy of its own,
and the copies' weights are averaged after every round.  The commonest windows
are predicted once for all texts, the others where they occur.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reposcope.llm import byte_windows, tables
from reposcope.llm.byte_windows import SYMBOLS

SIDE = 2
HIDDEN, STEPS, BATCH = 48, 1500, 2048
ROUNDS = 3
SHARE = 1_000_000  # distinct windows that one copy trains on
COMMON = 200_000  # windows whose predictions are kept for all texts


def around(data: np.ndarray) -> np.ndarray:
    """One number per byte: the bytes around it in base ``SYMBOLS``."""
    return byte_windows.numbered(data, SIDE, SIDE)


def windows(text: str | None) -> np.ndarray:
    """The windows of a text's bytes; texts lie between newlines."""
    return around(byte_windows.utf8(text))


def _split(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The neighbours (one column per place, each with its own inputs) and the masked symbol of windows."""
    digits = np.stack([numbers // SYMBOLS ** k % SYMBOLS for k in range(2 * SIDE, -1, -1)], axis=1)
    around = np.delete(digits, SIDE, axis=1) + SYMBOLS * np.arange(2 * SIDE)
    return around, digits[:, SIDE]


class Network:
    """Neighbour embeddings, summed and squashed, then a softmax over symbols."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.inputs = draw.normal(0, 0.3, (2 * SIDE * SYMBOLS, HIDDEN)).astype(np.float32)
        self.outputs = np.zeros((HIDDEN, SYMBOLS), dtype=np.float32)
        self.bias = np.zeros(SYMBOLS, dtype=np.float32)

    @classmethod
    def of(cls, weights: list[np.ndarray]) -> Network:
        """A network with copies of the given inputs, outputs and bias."""
        network = cls()
        network.inputs, network.outputs, network.bias = (part.copy() for part in weights)
        return network

    def weights(self) -> list[np.ndarray]:
        """Inputs, outputs and bias: plain arrays, which any Python worker can read."""
        return [self.inputs, self.outputs, self.bias]

    def predict(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values and log-probabilities of every symbol."""
        hidden = np.tanh(self.inputs[around].sum(axis=1))
        logits = hidden @ self.outputs + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return hidden, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def log_probabilities(self, numbers: np.ndarray) -> np.ndarray:
        """The log-probability of each window's middle byte."""
        logs = np.empty(len(numbers), dtype=np.float32)
        for start in range(0, len(numbers), BATCH):
            neighbours, masked = _split(numbers[start:start + BATCH])
            logs[start:start + BATCH] = self.predict(neighbours)[1][np.arange(len(masked)), masked]
        return logs

    def train(self, numbers: np.ndarray, counts: np.ndarray, steps: int = STEPS, seed: int = 0) -> None:
        """Adam in whole passes over all windows, each weighted by how often it occurs, for ``steps`` batches at least.

        A frequent window is split over several batches, and windows of like
        count are dealt to different ones, so that every batch resembles the corpus.
        """
        draw, batches = np.random.default_rng(seed), -(-len(numbers) // BATCH)
        share = counts * (batches / counts.sum())
        parts = np.clip(np.ceil(share * BATCH), 1, batches).astype(np.int32)
        ranked = np.argsort(-counts, kind="stable").astype(np.int32)
        ranked = np.repeat(ranked, parts[ranked])
        dealt = np.pad(ranked, (0, -len(ranked) % batches), constant_values=-1).reshape(-1, batches)
        share, steps = share / parts, -(-steps // batches) * batches
        weights = [self.inputs, self.outputs, self.bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            if (step - 1) % batches == 0:
                draw.permuted(dealt, axis=1, out=dealt)
            picked = dealt[:, (step - 1) % batches]
            picked = picked[picked >= 0]
            around, masked = _split(numbers[picked])
            hidden, logs = self.predict(around)
            error = np.exp(logs)
            error[np.arange(len(picked)), masked] -= 1
            error *= share[picked, None].astype(np.float32)
            inner = (error @ self.outputs.T) * (1 - hidden ** 2)
            by_input = np.zeros_like(self.inputs)
            for place in around.T:
                order = np.argsort(place, kind="stable")
                used, starts = np.unique(place[order], return_index=True)
                by_input[used] = np.add.reduceat(inner[order], starts)
            rate = 0.01 * (1 - step / (steps + 1))
            for k, slope in enumerate([by_input, hidden.T @ error, error.sum(axis=0)]):
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.01 * (slope ** 2 - second[k])
                scale = np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8
                weights[k] -= (rate * first[k] / (1 - 0.9 ** step) / scale).astype(np.float32)


def train_on(counted: DataFrame, network: Network) -> None:
    """Train ``network`` on all counted windows, in groups of about ``SHARE``.

    Every group trains a whole copy, so their number depends on the windows alone and not on how Spark deals out its tasks.
    """
    groups = -(-counted.count() // SHARE)
    rounds = min(groups, ROUNDS)
    for seed in range(rounds):
        shared = counted.sparkSession.sparkContext.broadcast(network.weights())

        def trained_copy(share: pa.Table) -> pa.Table:
            own = Network.of(shared.value)
            own.train(share["number"].to_numpy(), share["n"].to_numpy(), STEPS // rounds, seed)
            weights = np.concatenate([part.ravel() for part in own.weights()])
            return pa.table({"size": [share.num_rows], "weights": [weights.tobytes()]})

        group = F.pmod(F.hash("number"), F.lit(groups)).alias("group")
        trained = counted.groupBy(group).applyInArrow(trained_copy, "size long, weights binary").collect()
        mean = np.average([np.frombuffer(row.weights, dtype=np.float32) for row in trained], axis=0,
                          weights=[row.size for row in trained]).astype(np.float32)
        first, second = network.inputs.size, network.inputs.size + network.outputs.size
        network.inputs = mean[:first].reshape(network.inputs.shape)
        network.outputs = mean[first:second].reshape(network.outputs.shape)
        network.bias = mean[second:]


def fit(docs: DataFrame, network: Network | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Train ``network`` on all texts; the commonest windows, sorted, and the log-probability of their middle byte."""
    network = network or Network()
    counted = tables.kept(byte_windows.count(docs, around), "byte-windows")
    train_on(counted, network)
    common = counted.orderBy(F.desc("n"), "number").limit(COMMON).select("number").toPandas()
    numbers = np.sort(common["number"].to_numpy(dtype=np.int64))
    return numbers, network.log_probabilities(numbers)


def score_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars, log_likelihood (sum over the whole text) and mean_log_likelihood (per character).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    and empty texts have no characters, a sum of 0 and a null mean.  Repeated rows score alike.
    """
    network = Network()
    common, logs = fit(docs, network)
    shared = docs.sparkSession.sparkContext.broadcast((network.weights(), common, logs))

    @F.pandas_udf("struct<n_chars: long, log_likelihood: double>")
    def score(texts: pd.Series) -> pd.DataFrame:
        weights, common, logs = shared.value
        network = Network.of(weights)
        rows, sums, others = [], np.zeros(len(texts)), [np.empty(0, dtype=np.int64)]
        for row, text in enumerate(texts):
            found = windows(text)
            if len(found):
                place = np.minimum(np.searchsorted(common, found), len(common) - 1)
                known = common[place] == found
                sums[row] = logs[place[known]].sum(dtype=np.float64)
                others.append(found[~known])
                rows.append(np.full(len(others[-1]), row))
        distinct, where = np.unique(np.concatenate(others), return_inverse=True)
        if len(distinct):
            sums += np.bincount(np.concatenate(rows), network.log_probabilities(distinct)[where], len(texts))
        return pd.DataFrame({"n_chars": [len(text or "") for text in texts], "log_likelihood": sums})

    scored = docs.select("doc_id", score(F.col("text").cast("string")).alias("s")).select("doc_id", "s.*")
    return scored.withColumn("mean_log_likelihood", F.expr("log_likelihood / nullif(n_chars, 0)"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Pseudo-likelihood of every stored document."""
    return score_documents(tables.read(spark, root, "documents"))
