"""Scoring of whole documents with a small gated recurrent language model.

The output is factored: the network predicts the class of the next token, then the word within
its class. The most frequent tokens are classes of their own; all others fall into classes by
their ending. Within such a class, words are the leaves of a binary tree, and the network weighs
both sides of every fork on the way to the word; untrained forks follow the corpus counts. Every
leaf has an input vector, too. Words are dealt to leaves by hash, so that the model's size does
not grow with the vocabulary; those that share a leaf share its probability by their counts.
Counts cover every training document, and every
training document also trains the network: tasks start from one model, fit it to their own
documents by truncated backpropagation, and the results are averaged by token count.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from coppice.llm.text import mix, slices
from coppice.session import cut_lineage

#: The token that ends every document.
END = 7
ENDINGS = 16
#: Forks between a class and its words.
FORKS = 11
LEAVES = 1 << FORKS
#: The leaf of tokens that are classes of their own.
NO_LEAF = ENDINGS * LEAVES
#: Weights that travel together when the tasks' results are averaged.
BLOCK = 1 << 14
_FOLD = np.arange(256, dtype=np.int64)
_FOLD[65:91] += 32


@dataclass
class Vocabulary:
    """What tasks need to know of the corpus: of bounded size, whatever the corpus."""

    words: np.ndarray  # the most frequent tokens, sorted by hash
    counts: np.ndarray
    class_words: np.ndarray  # those that are classes of their own, sorted by hash
    leaf_log: np.ndarray  # log10 of each leaf's smoothed total, 0 for single tokens


def tokens_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of rows: token hashes with the end tokens, ending classes, and row starts."""
    for part in slices(texts):
        first = part.first + np.arange(len(part.first))
        tokens = np.full(first[-1], END, dtype=np.int64)
        places = np.arange(len(part.starts)) + part.row_of_word
        tokens[places] = part.hashes(lower=True).view(np.int64)
        endings = np.zeros(first[-1], dtype=np.int64)
        last = _FOLD[part.data[part.ends - 1]]
        before = _FOLD[part.data[np.maximum(part.ends - 2, part.starts)]]
        endings[places] = mix((last * 256 + before).astype(np.uint64)).view(np.int64) % ENDINGS
        yield tokens, endings, first


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(table, keys)
    at[at == len(table)] = 0
    return at, (table[at] == keys) if len(table) else np.zeros(len(keys), bool)


def _classes(vocabulary: Vocabulary, tokens: np.ndarray, endings: np.ndarray) -> np.ndarray:
    at, own = _find(vocabulary.class_words, tokens)
    classes = np.where(own, at + ENDINGS, endings)
    classes[tokens == END] = ENDINGS + len(vocabulary.class_words)
    return classes


def _leaves(classes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return np.where(classes < ENDINGS, classes * LEAVES + (tokens >> 24 & LEAVES - 1), NO_LEAF)


def _odds(totals: np.ndarray) -> np.ndarray:
    """Log-odds of the right side at every fork, from the totals of the leaves below.

    Fork 1 of a class is its root, and forks 2k and 2k + 1 follow fork k.
    """
    below = np.zeros((ENDINGS, 2 * LEAVES))
    below[:, LEAVES:] = totals.reshape(ENDINGS, LEAVES)
    for k in range(LEAVES - 1, 0, -1):
        below[:, k] = below[:, 2 * k] + below[:, 2 * k + 1]
    odds = np.zeros((ENDINGS, LEAVES), np.float32)
    odds[:, 1:] = np.log(below[:, 3::2] / below[:, 2::2][:, :LEAVES - 1])
    return odds.ravel()


def _sum_sorted(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``rows``, which are in order, and the sums of their ``values``, one line a column."""
    last = np.flatnonzero(np.append(rows[1:] != rows[:-1], True)[:len(rows)])
    sums = np.cumsum(values, axis=1, dtype=np.float64).take(last, axis=1)
    return rows[last], np.diff(sums, axis=1, prepend=0).T.astype(np.float32)


def _put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """``table[rows] = values``, several times faster, as every row is moved in one piece."""
    whole = np.dtype((np.void, table.shape[1] * table.itemsize))
    table.view(whole)[rows, 0] = np.ascontiguousarray(values, table.dtype).view(whole)[:, 0]


def token_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often every token occurs in the documents, summed within tasks first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(t, e) for t, e, _ in tokens_of(batch.column(0))]
            if parts:
                tokens, at, counts = np.unique(np.concatenate([t for t, _ in parts]),
                                               return_index=True, return_counts=True)
                endings = np.concatenate([e for _, e in parts])[at]
                yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(endings), pa.array(counts)],
                                                 ["token", "ending", "n"])

    return (docs.select(text_col).mapInArrow(run, "token long, ending long, n long")
            .groupBy("token").agg(F.sum("n").alias("n"), F.min("ending").alias("ending")))


def squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|) in place: bounded like the hyperbolic tangent, at a fraction of its cost."""
    size = np.abs(x)
    size += 1
    return np.divide(x, size, out=x)


def squash_slope(y: np.ndarray) -> np.ndarray:
    """The slope of ``squash`` where its value is ``y``."""
    return np.square(1 - np.abs(y))


def weigh(scores: np.ndarray) -> np.ndarray:
    """(1 + x / 256) ** 256 in place, close to the exponential; any positive weights make a
    distribution once divided by their sum."""
    scores *= np.float32(1 / 256)
    scores += 1
    for _ in range(8):
        np.square(scores, out=scores)
    return scores


class GatedModel:
    """A gated recurrent network over classes and words, with Adam and hand-written gradients."""

    def __init__(self, classes: int, odds: np.ndarray, hidden: int = 16, seed: int = 5):
        r = np.random.default_rng(seed)
        self.end = classes - 1
        # First index: what to keep of the state, what to reset for the new part, the new part.
        self.weights = {"inputs": r.normal(0, 0.1, (3, classes, hidden)),
                        "gates": r.normal(0, hidden ** -0.5, (3, hidden, hidden)),
                        "outputs": r.normal(0, 0.1, (hidden, classes)), "bias": np.zeros(classes),
                        "words": np.zeros((NO_LEAF + 1, hidden)), "forks": np.zeros((NO_LEAF, hidden))}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.ones = np.ones(classes, np.float32)
        self.odds = odds

    def step(self, state: np.ndarray, token: np.ndarray, leaf: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what the gradient needs of the way there."""
        given = self.weights["inputs"].take(token, axis=1)
        given[2] += self.weights["words"].take(leaf, axis=0)
        pushed = state @ self.weights["gates"]
        gates = given[:2]
        gates += pushed[:2]
        squash(gates)
        gates += 1
        gates *= np.float32(0.5)
        keep, reset = gates
        new = reset * pushed[2]
        new += given[2]
        squash(new)
        return new + keep * (state - new), keep, reset, new, pushed[2]

    def scores(self, states: np.ndarray) -> np.ndarray:
        """Unnormalised log-probabilities; they are bounded, as weights and states are."""
        scores = states @ self.weights["outputs"]
        scores += self.weights["bias"]
        return scores

    def way(self, states: np.ndarray, leaf: np.ndarray) -> tuple[np.ndarray, ...]:
        """The forks on the way to each leaf, their weights, the side to take (1 is right), and
        the probability of the right side."""
        inside = leaf.astype(np.int32) & LEAVES - 1
        place = (inside + LEAVES)[:, None]
        forks = (leaf.astype(np.int32) - inside)[:, None] + (place >> np.arange(FORKS, 0, -1, dtype=np.int32))
        weights = self.weights["forks"].take(forks, axis=0)
        odds = self.odds.take(forks) + np.einsum("nfh,nh->nf", weights, states)
        return forks, weights, place >> np.arange(FORKS - 1, -1, -1, dtype=np.int32) & 1, 1 / (1 + np.exp(-np.clip(odds, -60, 60)))

    def log_probability(self, state: np.ndarray, token: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        """Of every token's class and, within it, leaf."""
        scores = self.scores(state)
        weights = weigh(scores)
        out = np.log(weights[np.arange(len(token)), token] / (weights @ self.ones))
        inner = np.flatnonzero(leaf < NO_LEAF)
        _, _, side, right = self.way(state[inner], leaf[inner])
        chosen = np.maximum(np.where(side, right, 1 - right), np.float32(1e-26))
        out[inner] += np.log(np.multiply.reduce(chosen, axis=1, dtype=np.float64))
        return out

    def train(self, stream: np.ndarray, leaves: np.ndarray, rate: float, lanes: int = 64,
              window: int = 24) -> None:
        """Fit to a stream of tokens cut into lanes; states carry over from window to window."""
        lanes = max(1, min(lanes, len(stream) // (2 * window)))
        length = len(stream) // lanes
        lane, leaf = (x[:lanes * length].reshape(lanes, length).T.copy() for x in (stream, leaves))
        w, hidden = self.weights, self.weights["gates"].shape[1]
        mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        state, rounds = np.zeros((lanes, hidden), np.float32), 0
        rows = np.arange(lanes)
        for at in range(0, length - 1, window):
            steps = []
            for t in range(at, min(at + window, length - 1)):
                state = state * (lane[t] != self.end)[:, None]
                before = state
                state, *rest = self.step(state, lane[t], leaf[t])
                steps.append((before, state, lane[t], lane[t + 1], *rest))
            states = np.concatenate([s[1] for s in steps])
            wanted = np.concatenate([s[3] for s in steps])
            scores = self.scores(states)
            weigh(scores)
            scores *= (1 / (len(wanted) * (scores @ self.ones)))[:, None]
            scores[np.arange(len(wanted)), wanted] -= np.float32(1 / len(wanted))
            following = leaf[at + 1:at + 1 + len(steps)].ravel()
            # By leaf, so that words below the same fork are neighbours.
            inner = np.argsort(following.astype(np.uint16), kind="stable")[:np.count_nonzero(following < NO_LEAF)]
            forks, weights, side, right = self.way(states[inner], following[inner])
            error = ((right - side) / len(wanted)).astype(np.float32)
            slope = {"outputs": states.T @ scores, "bias": np.ones(len(scores), np.float32) @ scores,
                     "gates": np.zeros_like(w["gates"]), "inputs": np.zeros_like(w["inputs"])}
            below, errors = np.ascontiguousarray(states[inner].T), np.ascontiguousarray(error.T)
            levels = [_sum_sorted(forks[:, k], errors[k] * below) for k in range(FORKS)]
            sparse = {"forks": [np.concatenate(x) for x in zip(*levels)]}
            from_above = scores @ w["outputs"].T
            from_above[inner] += np.einsum("nf,nfh->nh", error, weights)
            from_above = from_above.reshape(len(steps), lanes, hidden)
            back, given, seen = np.zeros_like(state), [], []
            for t in range(len(steps) - 1, -1, -1):
                before, _, token, _, keep, reset, new, pushed = steps[t]
                back = back + from_above[t]
                to_new = back * (1 - keep) * squash_slope(new)
                to_inputs = np.stack([back * (before - new) * squash_slope(2 * keep - 1) / 2,
                                      to_new * pushed * squash_slope(2 * reset - 1) / 2, to_new])
                given.append(to_inputs)
                seen.append(token)
                to_pushed = to_inputs.copy()
                to_pushed[2] *= reset
                slope["gates"] += before.T @ to_pushed
                back = back * keep + (to_pushed @ w["gates"].transpose(0, 2, 1)).sum(axis=0)
                back *= (token != self.end)[:, None]
            chosen = np.zeros((len(w["bias"]), lanes * len(steps)), np.float32)
            chosen[np.concatenate(seen), np.arange(lanes * len(steps))] = 1
            given = np.concatenate(given, axis=1)
            slope["inputs"] = chosen @ given
            read = leaf[at:at + len(steps)][::-1].ravel()
            order = np.argsort(read.astype(np.uint16), kind="stable")
            sparse["words"] = _sum_sorted(read[order], np.ascontiguousarray(given[2].take(order, axis=0).T))
            rounds += 1
            for k, g in slope.items():
                mean[k], square[k], w[k] = self.updated(w[k], mean[k], square[k], g, rate, rounds)
            # Leaves and forks that the window does not touch keep their weights.
            for k, (touched, g) in sparse.items():
                tables = w[k], mean[k], square[k]
                m, q, new = self.updated(*(x.take(touched, axis=0) for x in tables), g, rate, rounds)
                for table, values in zip(tables, (new, m, q)):
                    _put_rows(table, touched, values)

    @staticmethod
    def updated(weights: np.ndarray, m: np.ndarray, q: np.ndarray, g: np.ndarray, rate: float,
                rounds: int) -> tuple[np.ndarray, ...]:
        """The running mean and mean square of the gradient, and the weights after one step."""
        m = m + 0.1 * (g - m)
        q = q + 0.01 * (g * g - q)
        return m, q, np.clip(weights - rate * (m / (1 - 0.9 ** rounds)) / (np.sqrt(q / (1 - 0.99 ** rounds)) + 1e-6), -4, 4)

    def score(self, stream: np.ndarray, leaves: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural-log probability of every whole document of the stream, side by side."""
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        start, total = first[:-1][order], np.zeros(len(order))
        alive = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), "left")
        state = np.zeros((len(order), self.weights["gates"].shape[1]), np.float32)
        token, leaf = np.full(len(order), self.end), np.full(len(order), NO_LEAF)
        for t, n in enumerate(alive):
            state = self.step(state[:n], token[:n], leaf[:n])[0]
            token, leaf = stream[start[:n] + t], leaves[start[:n] + t]
            total[:n] += self.log_probability(state, token, leaf)
        out = np.empty(len(order))
        out[order] = total
        return out


def _train(docs: DataFrame, text_col: str, vocabulary, model: GatedModel, sample_docs: int) -> None:
    """Start from a model fitted to a few documents, then fit and average over all of them."""
    def streams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray] | None:
        parts = [(_classes(vocabulary.value, t, e), t) for t, e, _ in tokens_of(texts)]
        if not parts:
            return None
        stream, tokens = (np.concatenate(x) for x in zip(*parts))
        return stream, _leaves(stream, tokens)

    sample = streams(docs.select(text_col).limit(sample_docs).toArrow().column(0).combine_chunks())
    if not sample:
        return
    for rate in (0.02, 0.01, 0.005):
        model.train(*sample, rate, lanes=32)
    names = list(model.weights)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What a task's documents change, times its tokens; most leaves of few texts stay 0."""
        own, seen = copy(model), 0
        own.weights = {k: v.copy() for k, v in model.weights.items()}
        for batch in batches:
            if given := streams(batch.column(0)):
                own.train(*given, 0.002, lanes=512)
                seen += len(given[0])
        if seen:
            flat = np.concatenate([(own.weights[k] - model.weights[k]).ravel() for k in names]) * np.float32(seen)
            parts = [flat[k:k + BLOCK].astype("<f4").tobytes() for k in range(0, len(flat), BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([seen] * len(parts)),
                                              pa.array(parts)], ["block", "seen", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        total: dict[int, int] = {}
        for batch in batches:
            for block, seen, part in zip(*(c.to_pylist() for c in batch.columns)):
                sums[block] = sums.get(block, 0) + np.frombuffer(part, "<f4").astype(np.float64)
                total[block] = total.get(block, 0) + seen
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array(list(total.values()), pa.int64()),
             pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["block", "seen", "sums"])

    schema = "block int, seen long, sums binary"
    change = (docs.select(text_col).mapInArrow(fit, schema).repartition("block").mapInArrow(add, schema)
              .toArrow().sort_by("block"))
    flat = np.frombuffer(b"".join(change.column("sums").to_pylist()), "<f8") / change.column("seen")[0].as_py()
    at = 0
    for k in names:
        size = model.weights[k].size
        model.weights[k] += flat[at:at + size].reshape(model.weights[k].shape).astype(np.float32)
        at += size


def language_model_scores(docs: DataFrame, training: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text", frequent: int = 1 << 18, single: int = 48,
                          sample_docs: int = 200) -> DataFrame:
    """Log10 probability of every document under unigram counts and under the recurrent model.

    Returns the id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.
    Tokens are words with A-Z in lower case, and one end per document; null texts are empty.
    Both scores give a token seen c times c + 0.5 shares. With nothing to learn from, all
    counts are zero.

    The ``frequent`` most common tokens are looked up within tasks; only the rarer tokens of
    each document are joined with the full count table. Ids are taken to be unique; rows that
    repeat an id share the sum over their rarer tokens.
    """
    spark = docs.sparkSession
    counts = cut_lineage(token_counts(training, text_col))
    top = counts.orderBy(F.desc("n"), "token").limit(frequent).toArrow()
    words, seen = (top.column(c).to_numpy().astype(np.int64) for c in ("token", "n"))
    order = np.argsort(words)
    class_words = np.sort(words[:single][words[:single] != END])
    totals = (counts.filter(~F.col("token").isin([END, *class_words.tolist()]))
              .groupBy((F.col("ending") * LEAVES + F.shiftright("token", 24).bitwiseAND(LEAVES - 1)).alias("leaf"))
              .agg(F.sum("n").alias("n"), F.count("n").alias("v")).toArrow())
    whole = counts.agg(F.sum("n").alias("n"), F.count("n").alias("v")).first()
    n_train, distinct = whole["n"] or 0, whole["v"]
    classes = ENDINGS + len(class_words) + 1
    # A class's share for unseen words is spread over its leaves.
    leaf_totals = np.full(NO_LEAF, 0.5 / LEAVES)
    leaf, n, v = (totals.column(c).to_numpy() for c in ("leaf", "n", "v"))
    leaf_totals[leaf] += n + 0.5 * v
    vocabulary = spark.sparkContext.broadcast(
        Vocabulary(words[order], seen[order], class_words, np.append(np.log10(leaf_totals), 0.0)))

    model = GatedModel(classes, _odds(leaf_totals))
    _train(training, text_col, vocabulary, model, sample_docs)
    base_log = float(np.log10(n_train + 0.5 * (distinct + 1)))
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            parts = list(tokens_of(batch.column(1)))
            stream = np.concatenate([_classes(known, t, e) for t, e, _ in parts])
            tokens = np.concatenate([t for t, _, _ in parts])
            first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, _, f in parts]))])
            leaves = _leaves(stream, tokens)
            at, common = _find(known.words, tokens)
            single_ = stream >= ENDINGS
            share = np.where(common, np.log10(known.counts[at] + 0.5), 0.0) if len(known.words) else (
                np.zeros(len(tokens)))
            sums = lambda x: np.add.reduceat(x, first[:-1])
            model_log = model.score(stream, leaves, first) / np.log(10)
            fixed = sums(np.where(single_, 0.0, share - known.leaf_log[leaves]))
            rare = np.flatnonzero(~common)
            row = np.searchsorted(first, rare, "right") - 1
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(row, np.arange(len(batch) + 1)), pa.int32()), pa.array(tokens[rare]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(first)), pa.array(sums(common.astype(np.int64))),
                 pa.array(sums(share)), pa.array(model_log + fixed), lists],
                [id_col, "n_tokens", "n_common", "share", "model", "rare"])

    scored = cut_lineage(docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, n_tokens long, n_common long, share double, model double, rare array<long>"))
    # The logarithm of half a count is what an unseen token has; seen ones add the difference.
    unseen = float(np.log10(0.5))
    rare = (scored.select(id_col, F.explode("rare").alias("token"))
            .join(counts.select("token", "n"), "token")
            .groupBy(id_col).agg(F.count("n").alias("_n"),
                                 F.sum(F.log10(F.col("n") + 0.5) - unseen).alias("_more")))
    rare = rare.withColumnRenamed(id_col, "_id")
    more = F.coalesce("_more", F.lit(0.0)) + F.size("rare") * unseen
    return scored.join(rare, F.col(id_col).eqNullSafe(F.col("_id")), "left").select(
        id_col, "n_tokens", (F.col("n_common") + F.coalesce("_n", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("share") + more - F.col("n_tokens") * base_log).alias("base_score"),
        (F.col("model") + more).alias("score"))
