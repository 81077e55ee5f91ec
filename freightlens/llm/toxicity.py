"""Toxicity scores from a string-kernel support vector machine.

Insults are short strings that writers disguise: gaps, doubled letters, inserted
signs. The kernel compares two words by the three-letter subsequences they
share, with less weight the wider a subsequence is spread, so a disguised insult
stays close to the plain one. A Nyström map over landmark words turns the kernel
into a linear machine, and because the kernel itself is a product of
subsequence vectors, the trained machine folds into one weight per subsequence.

Labels belong to whole documents, so a labelled sentence is a bag of words of
which some may be insults: the machine learns from each toxic sentence's most
telling word and from all words of clean sentences. Some words settle a text alone,
weaker ones only together, so a text scores by its most toxic words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import written

# Letters are coded in five bits: 1 to 26 for a to z, 27 to 29 shared by others,
# 30 and 31 for the start and the end of a word.
SYMBOLS = 32
WORD_LETTERS = 24
WIDEST = 7
DECAY = 0.6

# Most toxic documents the machine is fitted on, most sentences of them, how many
# of clean documents for each of either, and the longest length of a sentence.
TRAINING_DOCUMENTS = 2_000
TRAINING_SENTENCES = 20_000
CLEAN_SHARE = 3
SENTENCE_CHARS = 400
# Words of a text that decide on it.
TELLING_WORDS = 3
# Clean words in the first round of fitting, and rounds.
HARD_WORDS = 6_000
ROUNDS = 4
# Words that remain after this many are scored again when they return.
REMEMBERED_WORDS = 200_000

CODES = np.array([0, 30, 31, *(c - 96 if 97 <= c <= 122 else 27 + c % 3 for c in range(3, 1 << 10))], dtype=np.int32)

_SPACED = re.compile(r"(?<!\S)\w(?:\s+\w(?!\S)){2,}")
_SIGNS = re.compile(r"[\W\d_]+")


def words_of(text: str | None) -> set[str]:
    """Distinct lower-case words; letters written with spaces between them also count joined."""
    low = (text or "").lower()
    words = set(low.split())
    words.update("".join(m.group().split()) for m in _SPACED.finditer(low))
    return words


def fragments(word: str) -> list[str]:
    """The letters of a word, in overlapping parts if it is long."""
    word = _SIGNS.sub("", word)
    if len(word) <= WORD_LETTERS:
        return [word]
    step = WORD_LETTERS // 2
    return [word[at:at + WORD_LETTERS] for at in range(0, len(word) - step, step)]


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes and weights of the words' three-letter subsequences, one array pair per spread."""
    width = max(map(len, words), default=0) + 2
    letters = np.frombuffer("".join(f"\1{w}\2".ljust(width, "\0") for w in words).encode("utf-32-le"), "<u4")
    codes = CODES[np.minimum(letters, len(CODES) - 1)].reshape(len(words), width)
    for one in range(1, WIDEST - 1):
        for two in range(1, WIDEST - one):
            if one + two < codes.shape[1]:
                first, last = codes[:, :-one - two], codes[:, one + two:]
                code = (first * SYMBOLS + codes[:, one:-two]) * SYMBOLS + last
                yield code, np.where(last > 0, np.float32(DECAY ** (one + two - 2)), np.float32(0))


def embed(words: list[str]) -> np.ndarray:
    """Dense subsequence vectors of unit scale, for a bounded number of words."""
    out = np.zeros((len(words), SYMBOLS ** 3), dtype=np.float32)
    scale = np.zeros(len(words), dtype=np.float32)
    rows = np.arange(len(words))[:, None]
    for code, weight in subsequences(words):
        np.add.at(out, (np.broadcast_to(rows, code.shape), code), weight)
        scale += (weight ** 2).sum(axis=1)
    return out / np.sqrt(np.maximum(scale, 1e-6))[:, None]


@dataclass
class ToxicityModel:
    """Weight of every subsequence, and the margin at which a text counts as toxic."""

    weights: np.ndarray
    bias: float
    threshold: float = 1.5
    steepness: float = 4.0

    def margins(self, words: list[str]) -> np.ndarray:
        total = np.zeros(len(words), dtype=np.float32)
        scale = np.zeros(len(words), dtype=np.float32)
        for code, weight in subsequences(words):
            total += (self.weights[code] * weight).sum(axis=1)
            scale += (weight ** 2).sum(axis=1)
        return total / np.sqrt(np.maximum(scale, 1e-6)) + self.bias

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(-self.steepness * (margin - self.threshold), -60, 60)))

    def score_texts(self, texts: list[str | None], known: dict[str, float] | None = None) -> np.ndarray:
        """Probability that each whole text is toxic, by the margins of its most toxic words."""
        known, out = {} if known is None else known, []
        for text in texts:
            words = words_of(text)
            fresh = [w for w in words if w not in known]
            if len(known) + len(fresh) > REMEMBERED_WORDS:
                known.clear()
                fresh = list(words)
            for at in range(0, len(fresh), 20_000):
                part = fresh[at:at + 20_000]
                cut = [fragments(w) for w in part]
                margins = self.margins([f for c in cut for f in c])
                starts = np.cumsum([0, *map(len, cut[:-1])])
                known.update(zip(part, np.maximum.reduceat(margins, starts).tolist()))
            most = sorted(map(known.__getitem__, words))[-TELLING_WORDS:]
            # Without any toxic word, the most toxic one still ranks the text.
            out.append(sum(m for m in most if m > 0) or most[-1] / 10 if most else -1.0)
        return self.probability(np.array(out, dtype=float))


def squared_hinge(features: np.ndarray, labels: np.ndarray, importance: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps.

    A label's sign is its side and its size the margin asked for.
    """
    weights = np.zeros(features.shape[1])
    active = np.ones(len(labels), dtype=bool)
    for _ in range(30):
        used, y, c = features[active], labels[active], importance[active]
        weights = np.linalg.solve((used * c[:, None]).T @ used + ridge * np.eye(features.shape[1]), used.T @ (c * y))
        now = np.sign(labels) * (labels - features @ weights) > 0
        if (now == active).all():
            break
        active = now
    return weights


def distinct_uses(sentences: list[str]) -> Counter:
    """How many different pairs of neighbours each word has, so that copied passages count once."""
    uses = set()
    for sentence in sentences:
        words = ["", *sentence.lower().split(), ""]
        uses.update(zip(words, words[1:], words[2:]))
    return Counter(f for _, word, _ in uses for f in fragments(word) if len(f) > 2)


def fit(toxic: list[str], clean: list[str], landmarks: int = 256, seed: int = 5) -> ToxicityModel:
    """Train on sentences of toxic and of clean documents."""
    rng = np.random.default_rng(seed)
    bags = [{f for w in words_of(s) for f in fragments(w) if len(f) > 2} for s in toxic]
    bad, good = distinct_uses(toxic), distinct_uses(clean)
    toxic_uses, clean_uses = sum(bad.values()), sum(good.values())
    # Words that toxic sentences have more often than chance allows, given how many words are tried.
    chance = np.log(toxic_uses + 1) - np.log(toxic_uses + clean_uses + 2)
    strength = {f: n * (np.log(n / (n + good[f])) - chance) + good[f] * np.log(
        (good[f] + 1e-9) / (n + good[f]) / (1 - np.exp(chance) + 1e-9)) for f, n in bad.items() if n > 2 * good[f]}
    needed = np.log(len(bad) + 1) + 4
    # The most telling word of each toxic sentence; sentences without one are taken as clean talk.
    witnesses = Counter(max(found, key=lambda f: (strength[f], f)) for bag in bags
                        if (found := [f for f in bag if strength.get(f, 0) > needed]))
    if not witnesses or not good:
        return ToxicityModel(np.zeros(SYMBOLS ** 3, dtype=np.float32), -1.0)
    strongest = max(strength[f] for f in witnesses)
    damning = {f for f in witnesses if 5 * strength[f] > strongest}
    everyday = list(good)
    telling = [f for f, _ in witnesses.most_common(landmarks // 2)]
    hard = [everyday[n] for n in rng.permutation(len(everyday))[:HARD_WORDS]]
    model = None
    # Each round adds the clean words that the last machine found most toxic.
    for _ in range(ROUNDS):
        usual = list(dict.fromkeys(hard[::-1]))
        model = fit_words(witnesses, {f: good[f] for f in usual}, telling + usual[:landmarks - len(telling)], damning)
        margins = np.concatenate([model.margins(everyday[at:at + 20_000]) for at in range(0, len(everyday), 20_000)])
        hard += [everyday[n] for n in np.argsort(margins)[-HARD_WORDS // 2:]]
    return model


def fit_words(toxic: dict[str, int], clean: dict[str, int], landmarks: list[str],
              damning: set[str]) -> ToxicityModel:
    """The machine that tells ``toxic`` from ``clean`` words, both with their counts.

    Words that are ``damning`` on their own get twice the margin of the others.
    """
    base = embed(landmarks)
    values, vectors = np.linalg.eigh((base @ base.T).astype(float))
    keep = values > 1e-4 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    words = [*toxic, *clean]
    similar = np.concatenate([embed(words[at:at + 500]) @ base.T for at in range(0, len(words), 500)])
    features = np.c_[similar @ root, np.ones(len(words))]
    labels = np.r_[[2.0 if f in damning else 1.0 for f in toxic], -np.ones(len(clean))]
    importance = np.log1p([*toxic.values(), *clean.values()])
    for side in (labels > 0, labels < 0):
        importance[side] *= len(words) / importance[side].sum()
    weights = squared_hinge(features, labels, importance, ridge=1.0)
    folded = (root @ weights[:-1]) @ base
    return ToxicityModel(folded.astype(np.float32), float(weights[-1]))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, never trained on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_documents(labels: DataFrame, documents: int) -> DataFrame:
    """``doc_id`` and ``toxic`` of labelled documents drawn by hash, none of them held out."""
    known = labels.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(True))).select("doc_id", "toxic")
    return reduce(DataFrame.unionByName, [
        known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for kind, most in ((1, documents), (0, CLEAN_SHARE * documents))])


def labelled_sentences(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """Distinct ``sentence`` and whether a ``toxic`` document has it; ``marked`` is small."""
    texts = docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id")
    ends = F.lit(r"(?<=[.!?\n])\s+|(?<=\G.{%d})" % SENTENCE_CHARS)
    return (texts.select("toxic", F.explode(F.split("text", ends)).alias("sentence"))
            .groupBy("sentence").agg(F.max("toxic").alias("toxic")))


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS,
          sentences: int = TRAINING_SENTENCES) -> ToxicityModel:
    """Fit on sentences of labelled documents, both drawn by hash.

    At most ``documents`` toxic documents and ``sentences`` of their sentences
    count, and ``CLEAN_SHARE`` times as many clean ones.
    """
    rows = written(labelled_sentences(docs, training_documents(labels, documents)), "toxicity-sentences")
    drawn = [[r[0] for r in rows.where(F.col("toxic") == kind).orderBy(F.xxhash64("sentence"), "sentence")
              .select("sentence").limit(most).collect()] for kind, most in ((1, sentences), (0, CLEAN_SHARE * sentences))]
    return fit(*drawn)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. NULL and
    empty texts get the lowest score, repeated rows equal scores, and an empty
    table gives an empty result. A row without ``doc_id`` counts as held out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "score": shared.value.score_texts(batch["text"].tolist(), known)})

    scores = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scored, "doc_id long, score double")
    return scores.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(True)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the machine, trained on ``labels``, finds toxic.

    NULL and empty texts are not toxic and stay; repeated rows are judged alike; an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for batch in batches:
            yield batch[shared.value.score_texts(batch["text"].tolist(), known) < 0.5]

    return docs.mapInPandas(clean, docs.schema)
