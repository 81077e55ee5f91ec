"""Score documents by masked pseudo-likelihood.

A small network sees two words on either side of a masked one and predicts it.
The sum of the log-probabilities of all words of a document, each predicted from
both sides, says how much it reads like the corpus. Words are predicted in two
steps, as usual for large vocabularies: the network gives the probability of a
word's class, where every frequent word is a class of its own and all others
share some by hash; within a shared class a word is as likely as its count in the
corpus says. Those counts grow with the corpus, so they are summed up where Spark
brings the uses of a word together, and what they add goes back to the documents.
Texts are split into words once for both learning and scoring. The network learns
from every word of every document once.
"""

from __future__ import annotations

import itertools
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import written

OWN_CLASSES = 223
SHARED_CLASSES = 32
CLASSES = OWN_CLASSES + SHARED_CLASSES
PADDING = CLASSES
SIDE = 2
EMBEDDING, HIDDEN = 16, 32
TRAINING_ROUNDS = 2
BATCH, RATE = 128, 0.05
# Steps whose words are mixed, so that each learns from several documents.
MIXED_STEPS = 64
# Positions scored at a time, few enough for the processor's cache.
CHUNK = 256
# Multiplications up to which NumPy's matrix library takes its faster way for small matrices.
SMALL_PRODUCT = 1_000_000
# Words that a task counts together.
COUNTED_WORDS = 3_000_000
# Uses that smoothing adds to every word of a shared class, and to one unseen word.
SMOOTHING = 0.5
# Words and documents from which a block is full.
BLOCK_WORDS = 1_000_000
# Uses of words that a bucket holds on average, so that a task can count them.
BUCKET_USES = 1_000_000
# Odds whose exponentials could leave the range of single precision.
LARGE_ODDS = 60
# Products with ones add up faster than sums.
ONES = np.ones(CLASSES, dtype=np.float32)
# Where each row of a matrix with a column per class starts.
ROWS = np.arange(max(BATCH, CHUNK)) * CLASSES
# Places of each class's embedding among the weights.
CELLS = np.arange((CLASSES + 1) * EMBEDDING).reshape(-1, EMBEDDING)


def hashes(words: Sequence[str]) -> np.ndarray:
    return np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in words), dtype=np.int64, count=len(words))


def shared_class(word: str) -> int:
    return OWN_CLASSES + int(hashes([word])[0]) % SHARED_CLASSES


@dataclass
class Vocabulary:
    """Classes of the frequent words, and the log-probability of an unseen word within each class.

    All other words are dealt to ``buckets`` to be counted.
    """

    own: dict[str, int]
    within: np.ndarray
    buckets: int = 1

    def classes(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The class of each word and its bucket, which is -1 for words with their own class."""
        own = np.fromiter(map(self.own.get, words, itertools.repeat(-1)), dtype=np.int64, count=len(words))
        hashed = hashes(words)
        return (np.where(own < 0, OWN_CLASSES + hashed % SHARED_CLASSES, own).astype(np.uint8),
                np.where(own < 0, hashed // SHARED_CLASSES % self.buckets, -1))


def product(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> np.ndarray:
    """``left @ right``, a few rows at a time, so that each part is a small product."""
    parts = 1 + left.size * right.shape[1] // SMALL_PRODUCT
    for part in range(parts):
        rows = slice(part * len(left) // parts, (part + 1) * len(left) // parts)
        np.matmul(left[rows], right, out=out[rows])
    return out


def layers(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Views of the embedding, the inner weights and the outer ones, biases last."""
    inner = (CLASSES + 1) * EMBEDDING
    outer = inner + (2 * SIDE * EMBEDDING + 1) * HIDDEN
    return numbers[:inner].reshape(-1, EMBEDDING), numbers[inner:outer].reshape(-1, HIDDEN), numbers[outer:].reshape(CLASSES, -1)


class WindowNetwork:
    """Predicts the class of a word from the classes of its neighbours.

    All weights lie in one vector, so that a step changes them at once. A bias is the
    weight of an input that is always one.
    """

    def __init__(self, weights: np.ndarray | None = None, seed: int = 3):
        if weights is None:
            rng = np.random.default_rng(seed)
            shapes = ((CLASSES + 1, EMBEDDING), (2 * SIDE * EMBEDDING, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,))
            *first, outer, outer_bias = (rng.normal(0, 0.1, s) * (len(s) > 1) for s in shapes)
            weights = np.concatenate([w.ravel() for w in (*first, np.c_[outer.T, outer_bias])]).astype(np.float32)
        self.weights = weights
        self.squares = np.full(weights.shape, 1e-2, dtype=np.float32)
        # Reused by every call.
        self.slope, self.spare = np.empty((2, weights.size), dtype=np.float32)
        widths = (2 * SIDE * EMBEDDING + 1, HIDDEN, HIDDEN + 1, CLASSES, HIDDEN)
        self.room = [np.ones((max(BATCH, CHUNK), width), dtype=np.float32) for width in widths]
        # The outer weights row by row, as small products are only fast with such a right side.
        self.outward = np.empty((HIDDEN + 1, CLASSES), dtype=np.float32)
        self.most_odds = np.inf
        self.turn_outer()

    def turn_outer(self) -> None:
        """Bring ``outward`` and the limit of the odds up to date after a step."""
        self.outward[:] = layers(self.weights)[2].T
        # No input of the outer layer exceeds one, so its weights limit the odds, and a step changes each by the rate at most.
        self.most_odds += (HIDDEN + 1) * RATE
        if self.most_odds > LARGE_ODDS:
            self.most_odds = (ONES[:HIDDEN + 1] @ np.abs(self.outward)).max()

    def forward(self, around: np.ndarray) -> list[np.ndarray]:
        """What the layers see and give, valid until the next call.

        These are the inputs of the inner layer and its results, the inputs of the outer
        layer, the logarithmic odds of each class, and room for the inner layer's errors.
        """
        embedding, inner, _ = layers(self.weights)
        seen, bent, hidden, odds, _ = room = [layer[:len(around)] for layer in self.room]
        seen[:, :-1] = embedding.take(around, axis=0).reshape(len(around), -1)
        np.tanh(np.matmul(seen, inner, out=bent), out=bent)
        hidden[:, :-1] = bent
        product(hidden, self.outward, odds)
        if self.most_odds > LARGE_ODDS:
            odds -= odds.max(axis=1, keepdims=True)
        return room

    def log_probability(self, around: np.ndarray, words: np.ndarray) -> np.ndarray:
        odds = self.forward(around)[3]
        own = odds.reshape(-1)[ROWS[:len(words)] + words]
        return own - np.log(np.exp(odds, out=odds) @ ONES)

    def learn(self, around: np.ndarray, words: np.ndarray) -> None:
        """One step of gradient descent with a rate that adapts to each weight."""
        _, inner, outer = layers(self.weights)
        into, inner_slope, outer_slope = layers(self.slope)
        seen, bent, hidden, error, back = self.forward(around)
        total = np.exp(error, out=error) @ ONES
        error.reshape(-1)[ROWS[:len(words)] + words] -= total
        # Errors are still to be divided by this; their products with other layers are smaller.
        share = (1 / (total * len(words)))[:, None]
        product(error, outer[:, :-1], back)
        bent *= bent
        back *= np.subtract(1, bent, out=bent)
        back *= share
        hidden *= share
        product(error.T, hidden, outer_slope)
        # The bias needs its input again.
        hidden[:, -1] = 1
        np.matmul(seen.T, back, out=inner_slope)
        cells = CELLS.take(around, axis=0).ravel()
        into[:] = np.bincount(cells, (back @ inner[:-1].T).ravel(), into.size).reshape(into.shape)
        slope, spare = self.slope, self.spare
        self.squares += np.multiply(slope, slope, out=spare)
        slope *= RATE
        slope /= np.sqrt(self.squares, out=spare)
        self.weights -= slope
        self.turn_outer()


def windows(documents: list[np.ndarray]) -> np.ndarray:
    """Classes around each word of the documents, which don't see each other."""
    padding = np.full(SIDE, PADDING, dtype=np.uint8)
    padded = np.concatenate([padding, *itertools.chain.from_iterable((d, padding) for d in documents)])
    at = np.arange(sum(map(len, documents))) + np.repeat(np.arange(1, len(documents) + 1) * SIDE, list(map(len, documents)))
    return np.stack([padded[at + by] for by in range(-SIDE, SIDE + 1) if by], axis=1)


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def spaced_words(texts: list[str | None]) -> pa.Array:
    """All words of texts that have one space between words; texts without words are NULL."""
    return pc.split_pattern(pa.array(texts, pa.string()), " ").flatten()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``uses`` over all documents, summed up in each task first."""
    def counted(texts: list[str | None]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(spaced_words(texts).value_counts().flatten(), ["word", "uses"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, waiting = [], 0
        for text in itertools.chain.from_iterable(batch["text"].to_pylist() for batch in batches):
            words = words_of(text)
            texts.append(" ".join(words) or None)
            waiting += 1 + len(words)
            if waiting >= COUNTED_WORDS:
                yield counted(texts)
                texts, waiting = [], 0
        yield counted(texts)

    counts = docs.select("text").mapInArrow(count, "word string, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
    return written(counts, "lm-words")


def vocabulary(docs: DataFrame) -> Vocabulary:
    counts = word_counts(docs)
    frequent = [r[0] for r in counts.orderBy(F.desc("uses"), "word").limit(OWN_CLASSES).collect()]
    # As in hashes.
    shared = F.crc32(F.col("word").cast("binary")) % SHARED_CLASSES
    sizes = counts.where(~F.col("word").isin(frequent)).groupBy(shared.alias("shared")).agg(
        F.sum("uses").alias("uses"), F.count("*").alias("words")).collect()
    buckets = 1 + sum(row["uses"] for row in sizes) // BUCKET_USES
    within = np.zeros(CLASSES)
    for row in sizes:
        within[OWN_CLASSES + row["shared"]] = np.log(SMOOTHING / (row["uses"] + SMOOTHING * (row["words"] + 1)))
    return Vocabulary({word: n for n, word in enumerate(frequent)}, within, buckets)


class Block:
    """Documents as classes of words, and their words of shared classes, dealt to buckets."""

    SCHEMA = ("block long, bucket int, words string, uses binary, "
              "doc_id array<long>, turn array<int>, n_words array<long>, classes binary, places binary")
    ARROW = pa.schema({
        "block": pa.int64(), "bucket": pa.int32(), "words": pa.string(), "uses": pa.binary(), "doc_id": pa.list_(pa.int64()),
        "turn": pa.list_(pa.int32()), "n_words": pa.list_(pa.int64()), "classes": pa.binary(), "places": pa.binary()})

    def __init__(self) -> None:
        self.documents: list[tuple[int | None, int, int]] = []
        self.texts: list[str | None] = []
        self.size = 0

    def add(self, doc_id: int | None, turn: int, text: str | None) -> None:
        words = words_of(text)
        self.documents.append((doc_id, turn, len(words)))
        self.texts.append(" ".join(words) or None)
        self.size += 1 + len(words)

    def rows(self, block: int, words: Vocabulary) -> pa.RecordBatch:
        """One row per bucket with its words and how often they occur, and a last one with the documents.

        There, each word has its place among those of all buckets, after one place for words with their own class.
        """
        numbered = spaced_words(self.texts).dictionary_encode()
        distinct, places = numbered.dictionary.to_numpy(zero_copy_only=False), numbered.indices.to_numpy()
        classes, buckets = words.classes(distinct)
        uses = np.bincount(places, minlength=len(distinct)).astype(np.int32)
        order = np.argsort(buckets, kind="stable")
        order = order[np.searchsorted(buckets[order], 0):]
        place = np.zeros(len(distinct), dtype=np.int32)
        place[order] = np.arange(1, len(order) + 1)
        found, starts = np.unique(buckets[order], return_index=True)
        rows = [{"block": block, "bucket": bucket, "words": " ".join(distinct[part]), "uses": uses[part].tobytes()}
                for bucket, part in zip(found.tolist(), np.split(order, starts[1:]))]
        doc_id, turn, n_words = zip(*self.documents)
        rows.append({"block": block, "doc_id": doc_id, "turn": turn, "n_words": n_words,
                     "classes": classes[places].tobytes(), "places": place[places].tobytes()})
        return pa.RecordBatch.from_pylist(rows, self.ARROW)


def encoded(docs: DataFrame, words: Vocabulary, rounds: int = TRAINING_ROUNDS) -> DataFrame:
    """All documents as rows of blocks, each with the round that learns from it."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, number = Block(), itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for document in zip(*(column.to_pylist() for column in batch.columns)):
                block.add(*document)
                if block.size >= BLOCK_WORDS:
                    yield block.rows(next(number), shared.value)
                    block = Block()
        if block.documents:
            yield block.rows(next(number), shared.value)

    turn = F.pmod(F.xxhash64("doc_id"), F.lit(rounds)).cast("int")
    return written(docs.select(F.col("doc_id").cast("long"), turn, "text").mapInArrow(encode, Block.SCHEMA), "lm-blocks")


def documents_of(classes: bytes, n_words: list[int]) -> list[np.ndarray]:
    return np.split(np.frombuffer(classes, dtype=np.uint8), np.cumsum(n_words)[:-1])


def steps(documents: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Surroundings and classes of all words of the documents, at most ``BATCH`` at a time."""
    mixed, waiting, end = [], 0, object()
    for document in itertools.chain(documents, [end]):
        if document is not end:
            mixed.append(document)
            waiting += len(document)
        if waiting >= MIXED_STEPS * BATCH or document is end and waiting:
            around, masked = windows(mixed), np.concatenate(mixed)
            count = -(-waiting // BATCH)
            for step in range(count):
                yield around[step::count], masked[step::count]
            mixed, waiting = [], 0


def examples(texts: Iterable[str | None], words: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The steps that learn from the texts."""
    return steps(words.classes(words_of(text))[0] for text in texts)


def train(docs: DataFrame, words: Vocabulary, rounds: int = TRAINING_ROUNDS) -> WindowNetwork:
    """Train on every word of every document."""
    return train_on_blocks(encoded(docs, words, rounds), rounds)


def train_on_blocks(blocks: DataFrame, rounds: int = TRAINING_ROUNDS) -> WindowNetwork:
    """Tasks learn from their own documents, and their weights are averaged.

    Each round covers its share of the documents and starts from the average.
    """
    spark = blocks.sparkSession
    documents = blocks.where("bucket IS NULL").select("turn", "n_words", "classes")
    model = WindowNetwork()
    for turn in range(rounds):
        start = spark.sparkContext.broadcast(model.weights)

        def learn(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            own, learnt = WindowNetwork(start.value.copy()), 0
            share = (document for batch in batches for block in batch.to_pylist()
                     for at, document in zip(block["turn"], documents_of(block["classes"], block["n_words"])) if at == turn)
            for around, masked in steps(share):
                own.learn(around, masked)
                learnt += len(masked)
            yield pa.RecordBatch.from_pydict({"words": [learnt], "weights": [own.weights.astype(float) * learnt]})

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, learnt = 0.0, 0
            for batch in batches:
                total, learnt = total + np.sum(batch["weights"].tolist(), axis=0), learnt + int(batch["words"].sum())
            if learnt:
                yield pd.DataFrame({"words": [learnt], "weights": [total]})

        schema = "words long, weights array<double>"
        # However many tasks have learnt, the driver gets the sums of 16.
        sums = documents.mapInArrow(learn, schema).repartition(16).mapInPandas(add_up, schema).collect()
        learnt = sum(r["words"] for r in sums)
        if learnt:
            model = WindowNetwork((np.sum([r["weights"] for r in sums], axis=0) / learnt).astype(np.float32))
    return model


def log_likelihoods(documents: list[np.ndarray], words: Vocabulary, model: WindowNetwork) -> np.ndarray:
    """The sum of the log-probabilities of each document's words, each from both sides.

    Words of shared classes count as unseen; ``seen_gain`` is what their uses add.
    """
    around, masked = windows(documents), np.concatenate(documents)
    each = words.within[masked]
    for start in range(0, len(masked), CHUNK):
        part = slice(start, start + CHUNK)
        each[part] += model.log_probability(around[part], masked[part])
    return np.bincount(np.repeat(np.arange(len(documents)), list(map(len, documents))), each, len(documents))


def log_likelihood(text: str | None, words: Vocabulary, model: WindowNetwork) -> tuple[int, float]:
    """Number of words of one text and the sum of their log-probabilities."""
    classes = words.classes(words_of(text))[0]
    return len(classes), float(log_likelihoods([classes], words, model)[0])


def seen_gain(uses: np.ndarray) -> np.ndarray:
    """Log-probability that a word of a shared class has over an unseen one.

    Rounded to a binary fraction, so that sums don't depend on their order.
    """
    return np.round(np.log1p(uses / SMOOTHING) * 2 ** 20) / 2 ** 20


def bucket_gains(bucket: pa.Table) -> pa.Table:
    """What the words of a bucket gain by their uses in all blocks, for each block in the order of its words."""
    numbers: defaultdict[str, int] = defaultdict(itertools.count().__next__)
    words = [np.array([numbers[w] for w in row.as_py().split(" ")]) for row in bucket["words"]]
    uses = np.concatenate([np.frombuffer(row.as_py(), dtype=np.int32) for row in bucket["uses"]])
    gains = seen_gain(np.bincount(np.concatenate(words), uses))
    return pa.table({"block": bucket["block"], "bucket": bucket["bucket"],
                     "gains": pa.array([gains[w].tobytes() for w in words], pa.binary())})


def with_gains(block: pa.Table) -> pa.Table:
    """The documents of a block, with the gains of their words added."""
    *buckets, documents = block.sort_by("bucket").to_pylist()
    gains = np.concatenate([[0.0], *(np.frombuffer(b["gains"]) for b in buckets)])
    n_words = np.array(documents["n_words"])
    added = gains[np.frombuffer(documents["places"], dtype=np.int32)]
    sums = documents["log_likelihood"] + np.bincount(np.repeat(np.arange(len(n_words)), n_words), added, len(n_words))
    return pa.table({"doc_id": pa.array(documents["doc_id"], pa.int64()), "n_words": n_words, "log_likelihood": sums,
                     "score": sums / np.maximum(n_words, 1)})


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on ``docs`` and score each whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_words``, ``log_likelihood`` (the sum) and ``score``, the mean per
    word. NULL and wordless texts have no words and score 0; repeated rows get
    equal scores; an empty table gives an empty result.
    """
    words = vocabulary(docs)
    blocks = encoded(docs, words)
    shared = docs.sparkSession.sparkContext.broadcast((words, train_on_blocks(blocks).weights))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, weights = shared.value
        model = WindowNetwork(weights)
        for batch in batches:
            sums = [log_likelihoods(documents_of(classes.as_py(), n_words.as_py()), words, model)
                    for classes, n_words in zip(batch["classes"], batch["n_words"])]
            yield batch.drop_columns("classes").append_column("log_likelihood", pa.array(sums, pa.list_(pa.float64())))

    documents = blocks.where("bucket IS NULL").select("block", "doc_id", "n_words", "places", "classes").mapInArrow(
        scored, "block long, doc_id array<long>, n_words array<long>, places binary, log_likelihood array<double>")
    gains = blocks.where("bucket IS NOT NULL").select("block", "bucket", "words", "uses").groupBy("bucket").applyInArrow(
        bucket_gains, "block long, bucket int, gains binary")
    return documents.unionByName(gains, allowMissingColumns=True).groupBy("block").applyInArrow(
        with_gains, "doc_id long, n_words long, log_likelihood double, score double")
