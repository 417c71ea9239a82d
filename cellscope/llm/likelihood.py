"""Masked pseudo-likelihood of documents under a small bidirectional window network.

The network sees the words on both sides of a masked one and predicts it. The sum of the log
probabilities of all its words scores a document. Words fall into hashed buckets, and buckets into
classes: from the window, the network predicts the class first, then one of 16 groups in it, then the
bucket in its group. Every group and bucket has a vector of its own and starts from its count.

Every task trains a copy on its own part of the corpus; the copies are averaged after each round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.tables import read, stored
from cellscope.llm.words import pieces, span_hashes, text_bytes, word_spans

BUCKETS, CONTEXTS, CLASSES = 1 << 16, 1 << 10, 1 << 8
SIDE, WIDTH, HIDDEN = 2, 16, 32
FAN, NARROW = 16, 8  # branches of a node, and how many of the hidden units they see
CHUNK = 1 << 12  # words in a step of the branches
BLOCK = 1 << 9  # words scored at once, so few that their class scores stay in the processor's cache
OFFSETS = [o for o in range(-SIDE, SIDE + 1) if o]
SHAPES = [(CONTEXTS + 1, WIDTH), (len(OFFSETS) * WIDTH, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,)]


def starting_weights(seed: int = 1) -> np.ndarray:
    random = np.random.default_rng(seed)
    return np.concatenate([(random.standard_normal(s) * (len(s) > 1) / np.sqrt(s[0] if s[0] <= CONTEXTS else WIDTH)).ravel() for s in SHAPES]).astype(np.float32)


def parts(flat: np.ndarray) -> list[np.ndarray]:
    """The network's arrays as views of one flat array: embeddings, then two dense layers."""
    cuts = np.cumsum([np.prod(s) for s in SHAPES])[:-1]
    return [x.reshape(s) for x, s in zip(np.split(flat, cuts), SHAPES)]


def model(rows: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The network's arrays and the branches' vectors as views of one array of rows ``HIDDEN`` wide."""
    size = sum(int(np.prod(s)) for s in SHAPES)
    return parts(rows.ravel()[:size]), rows[-(-size // HIDDEN) :].reshape(-1, FAN, NARROW)


def windows(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The contexts around every word; beyond a text's ends stands a padding context."""
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    out = np.full((len(words), len(OFFSETS)), CONTEXTS)
    for column, o in enumerate(OFFSETS):
        here, there = (slice(o, None), slice(None, -o)) if o > 0 else (slice(None, o), slice(-o, None))
        same = text[here] == text[there]
        out[there, column] = np.where(same, words[here] % CONTEXTS, CONTEXTS)
    return out


def hidden(weights: list[np.ndarray], window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The network's input, a row for each word, and its hidden layer, a column for each word. From there
    on words are columns: NumPy is fastest where it works on many words side by side."""
    embeddings, w1, b1, *_ = weights
    x = embeddings.take(window, axis=0).reshape(len(window), -1)
    h = w1.T @ x.T
    h += b1[:, None]
    return x, np.tanh(h, out=h)


def class_scores(weights: list[np.ndarray], h: np.ndarray) -> np.ndarray:
    z = weights[3].T @ h
    z += weights[4][:, None]
    return z


def log_share(z: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log softmax of each column at its target; ``z`` is used up."""
    z -= z.max(0)
    own = z[target, np.arange(len(target))]
    return own - np.log(np.exp(z, out=z).sum(0))


def error(z: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Softmax of each column less 1 at its target, over the number of columns; ``z`` is used up."""
    z -= z.max(0)
    np.exp(z, out=z)
    z *= 1 / (z.sum(0) * len(target))
    z[target, np.arange(len(target))] -= 1 / len(target)
    return z


def branches(words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two choices that lead from a bucket's class to the bucket: a node, and which of its ``FAN``
    branches to take. Nodes 0 to ``CLASSES`` - 1 are the classes, then come their groups."""
    group, member = words // CLASSES % FAN, words // (CLASSES * FAN)
    return [(words % CLASSES, group), (CLASSES + words % CLASSES * FAN + group, member)]


def branch_logs(counts: np.ndarray) -> np.ndarray:
    """Log count of each branch of each node, from the counts of all buckets."""
    members = counts.reshape(FAN, FAN, CLASSES).transpose(2, 1, 0)  # class, group, member
    with np.errstate(divide="ignore"):  # what never occurs has no probability
        return np.log(np.concatenate([members.sum(2), members.reshape(-1, FAN)])).astype(np.float32)


def nodes(node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of each node begin and end, with the words of a node in a row."""
    first = np.flatnonzero(np.diff(node, prepend=-1))
    return first, np.append(first[1:], len(node))


def by_group(words: np.ndarray) -> np.ndarray:
    """The order by class and group, in which the words of any node are neighbours."""
    return np.argsort((words % CLASSES * FAN + words // CLASSES % FAN).astype(np.uint16), kind="stable")


def log_probabilities(weights: list[np.ndarray], vectors: np.ndarray, logs: np.ndarray, window: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Log probability of each word in its window: that of its class, and of each branch from there."""
    out, seen = np.zeros(len(words)), np.empty((NARROW, len(words)), np.float32)
    for i in range(0, len(words), BLOCK):
        _, h = hidden(weights, window[i : i + BLOCK])
        out[i : i + BLOCK] = log_share(class_scores(weights, h), words[i : i + BLOCK] % CLASSES)
        seen[:, i : i + BLOCK] = h[:NARROW]
    order = by_group(words)
    seen, more = seen.take(order, axis=1), np.zeros(len(words))
    for node, branch in branches(words[order]):
        for a, b in zip(*nodes(node)):
            more[a:b] += log_share(vectors[node[a]] @ seen[:, a:b] + logs[node[a], :, None], branch[a:b])
    out[order] += more
    return out


def adagrad(w: np.ndarray, s: np.ndarray, g: np.ndarray, rate: float) -> None:
    s += g * g
    w -= rate * g / (np.sqrt(s) + 1e-6)


def step(weights: list[np.ndarray], squares: list[np.ndarray], window: np.ndarray, target: np.ndarray, rate: float) -> None:
    """One Adagrad step on the mean cross-entropy of the classes, in place."""
    embeddings, w1, _, w2, _ = weights
    x, h = hidden(weights, window)
    dz = error(class_scores(weights, h), target)
    dh = (w2 @ dz) * (1 - h * h)
    at = window.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
    de = np.bincount(at.ravel(), (dh.T @ w1.T).ravel(), embeddings.size).astype(np.float32).reshape(embeddings.shape)
    for w, s, g in zip(weights, squares, (de, x.T @ dh.T, dh.sum(1), h @ dz.T, dz.sum(1))):
        adagrad(w, s, g, rate)


def branch_step(weights: list[np.ndarray], vectors: np.ndarray, squares: np.ndarray, logs: np.ndarray, window: np.ndarray, words: np.ndarray, rate: float) -> None:
    """One Adagrad step for each node on the mean cross-entropy of its branches, in place."""
    order = by_group(words)
    words, h = words[order], hidden(weights, window[order])[1][:NARROW]
    for node, branch in branches(words):
        first, end = nodes(node)
        found, n = node[first], end - first
        w, s = vectors[found], squares[found]
        z = (np.repeat(w, n, axis=0) @ h.T[:, :, None])[:, :, 0] + np.repeat(logs[found], n, axis=0)
        dz = error(z.T.copy(), branch) * len(words)
        sums = np.cumsum(dz[:, None] * h, axis=2, dtype=float)[:, :, end - 1].transpose(2, 0, 1)
        g = np.diff(sums, axis=0, prepend=0) / n[:, None, None]
        adagrad(w, s, g.astype(np.float32, order="C"), rate)
        vectors[found], squares[found] = w, s


def bucketed(docs: DataFrame) -> DataFrame:
    """doc_id and the bucket of each word, as little-endian unsigned 16-bit numbers."""

    def run(batches):
        for batch in pieces(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, first = word_spans(data, offsets)
            words = (span_hashes(data, starts, ends) >> np.uint64(48)).astype("<u2")
            cells = [words[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(cells, pa.binary())], names=["doc_id", "words"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, words binary")


def groups(batches, most: int = 1 << 20):
    """Words of many documents in a row with the ends of each, about ``most`` words at a time."""
    for batch in pieces(batches, "words", 2 * most):
        cells = batch.column("words").to_pylist()
        yield batch, np.frombuffer(b"".join(cells), "<u2").astype(np.int64), np.concatenate([[0], np.cumsum([len(c) // 2 for c in cells])])


def word_counts(rows: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all documents."""

    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for _, words, _ in groups(batches):
            total += np.bincount(words, minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    found = rows.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # BUCKETS rows at most
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def targets(n: int, turn: int, rounds: int) -> np.ndarray:
    """Which of ``n`` words are predicted in a round; over all rounds, each is once."""
    return np.arange(turn, n, rounds)


def fit(rows: DataFrame, counts: np.ndarray, rounds: int = 3, batch_size: int = 256, rate: float = 0.05, branch_rate: float = 0.2) -> np.ndarray:
    """Train the network: in each round every task learns from another share of the words of its
    documents, all of them by the last round. Each row of weights becomes the mean of the copies that
    have changed it, by the words they have seen. Returns the rows of a ``model``."""
    network, logs = starting_weights(), branch_logs(counts)
    flat = np.concatenate([network, np.zeros(-len(network) % HIDDEN + len(logs) * FAN * NARROW, np.float32)]).reshape(-1, HIDDEN)
    columns = [f"w{i}" for i in range(HIDDEN)]
    for turn in range(rounds):
        shared = rows.sparkSession.sparkContext.broadcast((flat, logs))

        def learn(batches, turn=turn, shared=shared):
            before, logs = shared.value
            own = before.copy()
            weights, vectors = model(own)
            squares, vector_squares, seen = [np.full(s, 1e-4, np.float32) for s in SHAPES], np.full(vectors.shape, 1e-4, np.float32), 0
            for _, words, ends in groups(batches):
                at = np.random.default_rng([turn, len(words)]).permutation(targets(len(words), turn, rounds))
                window, words = windows(words, ends)[at], words[at]
                for i in range(0, len(at), batch_size):
                    step(weights, squares, window[i : i + batch_size], words[i : i + batch_size] % CLASSES, rate)
                for i in range(0, len(at), CHUNK):
                    branch_step(weights, vectors, vector_squares, logs, window[i : i + CHUNK], words[i : i + CHUNK], branch_rate)
                seen += len(at)
            changed = np.flatnonzero((own != before).any(1))
            for place in np.array_split(changed, len(changed) // 8192 + 1):
                yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), pa.array(np.full(len(place), seen)), *map(pa.array, own[place].T.copy())], names=["place", "seen", *columns])

        copies = rows.mapInArrow(learn, "place int, seen long, " + ", ".join(f"{c} float" for c in columns))
        mean = copies.groupBy("place").agg(*[(F.sum(F.col(c) * F.col("seen").cast("double")) / F.sum("seen")).cast("float").alias(c) for c in columns])
        found = mean.toPandas()  # as many rows as the model has
        flat = flat.copy()
        flat[found["place"]] = found[columns]
    return flat


def pseudo_likelihood(docs: DataFrame, **training) -> DataFrame:
    """Score every document by a network trained on all of them.

    Takes ``doc_id`` and ``text``. Returns doc_id, n_words, log_likelihood (the sum over its words)
    and mean_log_likelihood. Null texts and texts without words have a sum of 0 and no mean; repeated
    rows score alike; an empty table gives an empty result."""
    rows = stored(bucketed(docs), "likelihood")
    counts = word_counts(rows)
    shared = docs.sparkSession.sparkContext.broadcast((fit(rows, counts, **training), branch_logs(counts)))

    def score(batches):
        flat, branch = shared.value
        weights, vectors = model(flat)
        for batch, words, ends in groups(batches):
            window = windows(words, ends)
            logs = log_probabilities(weights, vectors, branch, window, words)
            sums = np.diff(np.concatenate([[0], np.cumsum(logs)])[ends])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(ends)), pa.array(sums)], names=["doc_id", "n_words", "log_likelihood"])

    scored = rows.mapInArrow(score, "doc_id long, n_words long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Pseudo-log-likelihood of every document."""
    return pseudo_likelihood(read(spark, root, "documents"))
