"""A gated recurrent language model that scores whole documents.

A token's probability has two factors: the probability of its word class, which a
recurrent network with update and reset gates predicts from everything before it,
and its probability within the class, from word counts over the whole training
corpus. A word's class follows from its ending, so words never met have one too.

The network is trained by truncated backpropagation. Every task starts from the
same weights and goes through its own part of all training documents; the weights
are averaged, weighted by tokens, and a further pass starts from the average.
Scoring carries the state through all windows of a document, from its first token
to its end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huckline.llm.language_id import held_out
from huckline.llm.text import as_bytes, map_texts, read_table, word_hashes, written

CLASSES = 128  # the last one is the end of a text
END = CLASSES - 1
HIDDEN = 16


class WordClasses(dict):
    """Class by a word's last three bytes."""

    def __missing__(self, ending: bytes) -> int:
        self[ending] = found = xxhash.xxh32_intdigest(ending) % END
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, [x[-3:] for x in words]), np.int16, len(words))


class Network(NamedTuple):
    """Weights; gates and candidate stand side by side in thirds: reset, update, candidate."""

    inputs: np.ndarray  # classes x 3 hidden
    state: np.ndarray  # hidden x 3 hidden
    output: np.ndarray  # hidden x classes
    bias: np.ndarray  # classes

    @staticmethod
    def fresh(shares: np.ndarray, hidden: int = HIDDEN) -> Network:
        """Predicts each class by its share until it has learned better."""
        normal = np.random.default_rng(5).standard_normal
        return Network(*(x.astype(np.float32) for x in (0.3 * normal((len(shares), 3 * hidden)), normal((hidden, 3 * hidden)) / hidden**0.5,
                                                       0.05 * normal((hidden, len(shares))), np.log(shares))))

    @property
    def hidden(self) -> int:
        return len(self.state)

    def gates(self, classes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        h, given, kept = self.hidden, self.inputs.take(classes, axis=0), state @ self.state
        both = given[:, : 2 * h] + kept[:, : 2 * h]
        np.exp(np.negative(both, out=both), out=both)
        both += 1
        np.reciprocal(both, out=both)
        reset, update = both[:, :h], both[:, h:]
        candidate = reset * kept[:, 2 * h:]
        candidate += given[:, 2 * h:]
        return reset, update, np.tanh(candidate, out=candidate), kept[:, 2 * h:]

    def step(self, classes: np.ndarray, state: np.ndarray) -> np.ndarray:
        _, update, candidate, _ = self.gates(classes, state)
        return candidate + update * (state - candidate)

    def log_odds(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log probability of the target classes."""
        logits = self.logits(states)
        wanted = logits[np.arange(len(targets)), targets]
        return wanted - np.log(np.exp(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype))

    def logits(self, states: np.ndarray) -> np.ndarray:
        """Less the highest value that any state could give, so that their exponentials stay finite."""
        logits = states @ self.output
        logits += self.bias - (np.abs(self.output).sum(axis=0) + self.bias).max()
        return logits

    def gradients(self, classes: list[np.ndarray], targets: list[np.ndarray], state: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Of the mean loss over one window, and the state after it.

        Lanes are sorted by length: a step has the first so many of the step before.
        """
        h, kept = self.hidden, []
        for x in classes:
            before = state[: len(x)]
            reset, update, candidate, gated = self.gates(x, before)
            state = candidate + update * (before - candidate)
            kept.append((x, before, reset, update, candidate, gated, state))
        states, wanted = np.concatenate([x[-1] for x in kept]), np.concatenate(targets)
        errors = self.logits(states)
        np.exp(errors, out=errors)
        errors /= errors.sum(axis=1, keepdims=True)
        errors[np.arange(len(wanted)), wanted] -= 1
        errors /= len(wanted)
        back = errors @ self.output.T
        ends = np.cumsum([len(x) for x in classes])
        slopes, later = [], np.zeros((0, h), np.float32)
        for (x, before, reset, update, candidate, gated, _), end in zip(kept[::-1], ends[::-1]):
            own = back[end - len(x): end]
            own[: len(later)] += later
            to_candidate = own * (1 - update) * (1 - candidate**2)
            slope = np.concatenate([to_candidate * gated * reset * (1 - reset), own * (before - candidate) * update * (1 - update), to_candidate], axis=1)
            through = np.concatenate([slope[:, : 2 * h], to_candidate * reset], axis=1)
            later = own * update + through @ self.state.T
            slopes.append((x, slope, before.T @ through))
        read = np.concatenate([x for x, _, _ in slopes])
        order, inputs = np.argsort(read, kind="stable"), np.zeros_like(self.inputs)
        present, first = np.unique(read[order], return_index=True)
        inputs[present] = np.add.reduceat(np.concatenate([x for _, x, _ in slopes])[order], first)
        return [inputs, sum(x for _, _, x in slopes), states.T @ errors, errors.sum(axis=0)], state


class Lanes:
    """Texts side by side, longest first, read one token at a time."""

    def __init__(self, texts: list[np.ndarray]):
        self.order = np.argsort([-len(x) for x in texts], kind="stable")
        self.lengths = np.array([len(texts[k]) for k in self.order])
        self.starts = np.append(0, self.lengths.cumsum()[:-1])
        self.tokens = np.concatenate([texts[k] for k in self.order])
        self.steps = int(self.lengths[0])

    def at(self, t: int) -> tuple[np.ndarray, np.ndarray]:
        """Each open text's token before place ``t`` and the one there; a text begins after an end."""
        places = self.starts[: np.searchsorted(-self.lengths, -t)] + t
        return (self.tokens[places - 1] if t else np.full(len(places), END)), self.tokens[places]


def log_probabilities(network: Network, texts: list[np.ndarray], at_once: int = 16384) -> np.ndarray:
    """Natural log probability of the classes of every text, state carried from window to window."""
    lanes = Lanes(texts)
    sums = np.zeros(len(texts))
    state, t = np.zeros((len(texts), network.hidden), np.float32), 0
    while t < lanes.steps:
        window, first = [], len(lanes.at(t)[1])
        for t in range(t, min(lanes.steps, t + max(1, min(64, at_once // first)))):
            before, now = lanes.at(t)
            state = network.step(before, state[: len(now)])
            window.append((state, now))
        t += 1
        found = network.log_odds(np.concatenate([x for x, _ in window]), np.concatenate([x for _, x in window]))
        sums[:first] += np.bincount(np.concatenate([np.arange(len(x)) for _, x in window]), found, first)
    out = np.empty(len(texts))
    out[lanes.order] = sums
    return out


def train(network: Network, texts: list[np.ndarray], rate: float, window: int = 24, longest: int = 960, lanes_at_once: int = 256, least_lanes: int = 8) -> Network:
    """One pass over the texts. Every window gives gradients and carries the state on.

    Texts are cut every ``longest`` tokens so that they can be read side by side,
    up to ``lanes_at_once``. Few texts are read in narrower groups, for more updates.
    """
    texts = [x[k: k + longest] for x in texts for k in range(0, len(x), longest)]
    np.random.default_rng(len(texts)).shuffle(texts)
    lanes_at_once = max(least_lanes, min(lanes_at_once, len(texts) // 16))
    weights = [x.copy() for x in network]
    squares, updates = [np.zeros_like(x) for x in weights], 0
    for start in range(0, len(texts), lanes_at_once):
        lanes = Lanes(texts[start: start + lanes_at_once])
        state = np.zeros((len(lanes.lengths), network.hidden), np.float32)
        now_rate = rate * (1 - 0.9 * start / len(texts))  # smaller steps towards the end of the pass
        for t in range(0, lanes.steps, window):
            pairs = [lanes.at(x) for x in range(t, min(t + window, lanes.steps))]
            slopes, state = Network(*weights).gradients(*zip(*pairs), state)
            updates += 1
            seen = 1 - 0.95**updates  # the running means start at zero
            for x, slope, square in zip(weights, slopes, squares):
                square += 0.05 * (slope**2 - square)
                x -= now_rate * slope / (np.sqrt(square / seen) + 1e-4)
    return Network(*weights)


class Words(NamedTuple):
    """A slice of rows with the lower-cased words of all its texts, and where each text's words end."""

    batch: pa.RecordBatch
    words: list[bytes]
    ends: np.ndarray


def read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        texts = [x.lower().split() if x else [] for x in as_bytes(batch)]
        yield Words(batch, [*chain.from_iterable(texts)], np.cumsum([*map(len, texts)]))


def class_codes(slices: Iterator[Words], at_once: int) -> Iterator[list[np.ndarray]]:
    """The texts as classes, an end after each, in groups of about ``at_once`` tokens."""
    classes, codes, size = WordClasses(), [], 0
    for _, words, ends in slices:
        found = np.insert(classes.of(words), ends, np.int16(END))
        codes += np.split(found, ends[:-1] + np.arange(1, len(ends)))
        size += len(found)
        if size >= at_once:
            yield codes
            codes, size = [], 0
    if codes:
        yield codes


class Lookup:
    """Values of sorted 64-bit keys that are spread evenly, as hashes are.

    The upper bits lead to the few keys that share them, so no search is needed.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, bits: int = 20):
        self.keys, self.values, self.shift = np.append(keys, np.uint64(0)), np.append(values, 0.0), np.uint64(64 - bits)
        upper = (keys >> self.shift).astype(np.int64)
        self.first = np.append(0, np.bincount(upper, minlength=1 << bits).cumsum())
        self.longest = int(np.diff(self.first).max())

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's value, or 0, and whether it is there."""
        upper = (keys >> self.shift).astype(np.int64)
        first, places = self.first[upper], np.full(len(keys), -1)
        for k in range(self.longest):
            at = np.minimum(first + k, len(self.keys) - 2)
            places = np.where(self.keys[at] == keys, at, places)
        return self.values[places], places >= 0


def count_words(texts: DataFrame, most: int = 250_000) -> DataFrame:
    """(word, class, n) over all texts; a word is its 64-bit hash. Added up in the task before it is shuffled."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, counts = WordClasses(), Counter()

        def rows() -> pa.RecordBatch:
            words = [*counts]
            return pa.RecordBatch.from_arrays([pa.array(word_hashes(words).view(np.int64)), pa.array(classes.of(words)), pa.array(counts.values(), pa.int64())], ["word", "class", "n"])

        for _, words, _ in read_words(batches):
            counts.update(words)
            if len(counts) > most:
                yield rows()
                counts.clear()
        yield rows()

    return map_texts(texts, work, "word long, class short, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))


def train_network(texts: DataFrame, network: Network, rounds: int = 1) -> Network:
    """Passes over all texts, the tasks' weights averaged after each."""
    for k in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(tuple(network))

        def work(batches: Iterator[pa.RecordBatch], rate: float = 0.02 / (1 + 2 * k)) -> Iterator[pa.RecordBatch]:
            learned, seen = Network(*shared.value), 0
            for codes in class_codes(read_words(batches), at_once=2_000_000):
                learned = train(learned, codes, rate)
                seen += sum(map(len, codes))
            if seen:
                flat = np.concatenate([x.ravel() for x in learned]).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen), pa.array(np.full(len(flat), seen))], ["place", "weighted", "seen"])

        sums = map_texts(texts, work, "place long, weighted double, seen long").groupBy("place").agg((F.sum("weighted") / F.sum("seen")).alias("x"))
        flat = np.array([r["x"] for r in sums.orderBy("place").collect()], np.float32)
        if len(flat):
            parts = np.split(flat, np.cumsum([x.size for x in network])[:-1])
            network = Network(*(x.reshape(old.shape) for x, old in zip(parts, network)))
    return network


def score_documents(documents: DataFrame, is_held_out: Column, rounds: int = 1, frequent: int = 200_000) -> DataFrame:
    """Log10 probability of every whole document, beside that of plain word counts.

    Learns from the rows for which ``is_held_out`` is false. Returns doc_id,
    held_out, n_tokens, n_known (tokens met in training), train_tokens, base_score
    (counts plus one, over all words alike) and score (the model's). A null or empty
    text is its end alone; repeated rows are scored each.

    The network takes ``rounds`` passes over the training texts; a corpus of few
    documents may need more than one. The ``frequent`` commonest words' counts are sent to all tasks; the other words
    of each document meet their counts in a join.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), is_held_out.alias("held_out"))
    training = documents.where("NOT held_out").select("text")
    counts = written(count_words(training), "word-counts")
    n_texts = training.count()
    totals = np.zeros((CLASSES, 2))
    for row in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        totals[row["class"]] = row["n"], row["v"]
    totals[END] = n_texts, n_texts > 0
    n_tokens, n_words = map(int, totals.sum(axis=0))
    # Each class keeps room for one word that was never met, as the plain counts do.
    sizes = totals.sum(axis=1) + 1
    network = train_network(training, Network.fresh(sizes / sizes.sum()), rounds)

    top = counts.orderBy(F.desc("n"), "word").limit(frequent).select("word", "n").toArrow()
    words = top.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    shared = documents.sparkSession.sparkContext.broadcast((tuple(network), words[order], np.log10(top.column("n").to_numpy()[order] + 1.0), np.log10(sizes)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, words, logs, sizes = shared.value
        network, table, group = Network(*weights), Lookup(words, logs), []
        row = TaskContext.get().partitionId() << 33

        def looked_up(slices: Iterator[Words]) -> Iterator[Words]:
            """Hands the slices on and keeps what the frequent words add up to in each text."""
            for x in slices:
                hashes, starts = word_hashes(x.words), np.append(0, x.ends[:-1])
                values, known = table.find(hashes)
                rare = pa.ListArray.from_arrays(pa.array(np.append(0, (~known).cumsum())[np.append(0, x.ends)], pa.int32()), pa.array(hashes[~known].view(np.int64)))
                # A text's sum is a difference of running sums, of whole numbers so that it is exact.
                sums = lambda y: np.append(0, y.cumsum())[x.ends] - np.append(0, y.cumsum())[starts]
                group.append((x.batch.column("doc_id"), x.batch.column("held_out"), pa.array(sums(known)), pa.array(sums(np.rint(values * 2**32).astype(np.int64)) / 2**32), rare))
                yield x

        for codes in class_codes(looked_up(read_words(batches)), at_once=2_500_000):
            by_class = log_probabilities(network, codes) / np.log(10) - [sizes[x].sum() for x in codes]
            doc_id, is_held_out, known, logged, rare = map(pa.concat_arrays, zip(*group))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(codes))), doc_id, is_held_out, pa.array([*map(len, codes)], pa.int64()), known, logged, pa.array(by_class), rare],
                ["row", "doc_id", "held_out", "n_tokens", "known", "logged", "by_class", "rare"])
            row += len(codes)
            group.clear()

    scored = written(map_texts(documents, work, "row long, doc_id long, held_out boolean, n_tokens long, known long, logged double, by_class double, rare array<long>"), "scored")
    # A word without a count adds log10(0 + 1) = 0, so an inner join is enough.
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logged"))
    end = F.lit(float(np.log10(n_texts + 1)))
    logged = F.col("logged") + F.coalesce("more_logged", F.lit(0.0)) + end
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0)) + int(n_texts > 0)).alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
        (logged - F.col("n_tokens") * float(np.log10(n_tokens + n_words + 1))).alias("base_score"), (logged + F.col("by_class")).alias("score"))


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document of the corpus by a model of six sevenths of it."""
    return score_documents(read_table(spark, folder, "documents"), held_out(F.col("doc_id"), 7, 2))
