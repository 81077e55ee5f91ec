"""Ranked lexical search with hashed max-sketches.

Each document's terms are hashed to a fixed number of cells, and every cell keeps
the largest impact among its terms. Looking the terms of all items up in these
sketches, many documents at once, bounds each score from above. Documents are then
scored exactly by falling bound until no bound left reaches the worst score kept.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.common import id_text, whole_ids, written

# Cells of a sketch, and documents looked up together.
CELLS = 4096
TOGETHER = 256
# Distinct terms counted in a task before they are passed on.
COUNTED_TERMS = 200_000
# Items searched for in one pass over the documents, and their distinct terms; the weights of both are broadcast.
PASS_ITEMS, PASS_TERMS = 1000, 500_000
# Makes up for rounding where bounds are added in single precision.
MARGIN = 1.001

# ASCII letters in lower case and digits as they are, other ASCII characters as spaces; bytes of other characters stay.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and all non-ASCII characters, in UTF-8, only A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def corpus_counts(docs: DataFrame) -> DataFrame:
    """Documents holding each term, and in the row with a NULL term all documents with any and their ``words``."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, documents, words = Counter(), 0, 0

        def frame(counts, words) -> pd.DataFrame:
            return pd.DataFrame({"term": list(counts), "documents": list(counts.values()), "words": words})

        for batch in batches:
            for text in batch["text"]:
                terms = terms_of(text)
                documents += bool(terms)
                words += len(terms)
                holding.update(set(terms))
                if len(holding) > COUNTED_TERMS:
                    yield frame(holding, 0)
                    holding.clear()
        if holding:
            yield frame(holding, 0)
        yield frame({None: documents}, words)

    partial = docs.select("text").mapInPandas(counted, "term binary, documents long, words long")
    return partial.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))


def item_terms(items: DataFrame, counts: DataFrame) -> DataFrame:
    """Each item's terms with their number in the item and in how many documents they are; others are left out.

    ``item`` numbers the rows of ``items``, so rows that share an id stay apart.
    """
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"]):
                if not (counts := Counter(terms_of(text))):
                    continue
                yield pd.DataFrame({"item": item, "term": list(counts), "repeats": list(counts.values())})

    found = items.select("item", "text").mapInPandas(split, "item long, term binary, repeats long")
    return found.join(counts, "term").select("item", "term", "repeats", "documents")


def item_blocks(terms: DataFrame) -> Iterator[list[tuple[int, bytes, int, int]]]:
    """The items' terms in groups of whole items, small enough for one pass each."""
    block: list[tuple[int, bytes, int, int]] = []
    items = 0
    for row in terms.orderBy("item").toLocalIterator():
        if block and row[0] != block[-1][0]:
            items += 1
            if items >= PASS_ITEMS or len(block) >= PASS_TERMS:
                yield block
                block, items = [], 0
        block.append(tuple(row))
    if block:
        yield block


def impact(tf, length_norm):
    """What ``tf`` occurrences add for a term of weight 1, in whole numbers; grows with ``tf`` up to 1,000,000."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * length_norm)


def cell_of(term: bytes) -> int:
    return zlib.crc32(term) % CELLS


class ItemSet:
    """Items to search for together: their terms' weights, also summed by cell."""

    def __init__(self, block: list[tuple[int, bytes, int, int]], documents: int):
        self.items = sorted({row[0] for row in block})
        number = {item: n for n, item in enumerate(self.items)}
        self.terms: list[list[tuple[bytes, int]]] = [[] for _ in self.items]
        self.cells = np.zeros((CELLS, len(self.items)), dtype=np.float32)
        for item, term, repeats, holding in block:
            weight = repeats * math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
            self.terms[number[item]].append((term, weight))
            self.cells[cell_of(term), number[item]] += weight

    def score(self, item: int, counts: Counter, length_norm: int) -> int:
        return sum(weight * impact(counts[term], length_norm) for term, weight in self.terms[item] if term in counts)


def sketches(counts: list[Counter], norms: np.ndarray) -> np.ndarray:
    """One row per document: the largest impact of the terms in each cell."""
    held = np.zeros((len(counts), CELLS), dtype=np.float32)
    row = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
    cell = np.fromiter((cell_of(term) for c in counts for term in c), dtype=np.int64, count=len(row))
    tf = np.fromiter((n for c in counts for n in c.values()), dtype=np.int64, count=len(row))
    rising = np.argsort(tf, kind="stable")  # of several values for a cell, the last one stays
    row, cell, tf = row[rising], cell[rising], tf[rising]
    held[row, cell] = impact(tf, norms[row])
    return held


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item's terms best.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``. Scores
    weigh rare terms more, repeated ones ever less and long documents down, all
    in whole numbers. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; ties go to the
    smaller id, a NULL id last. Documents without a common term are no match, so NULL and
    empty texts match nothing. Repeated documents all count and can all match;
    rows of ``items`` that share an id are ranked one by one. An empty table on
    either side gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(id_text(), "text")
    items = written(items.select("item_id", "text", F.monotonically_increasing_id().alias("item")), "search-items")
    counts = written(corpus_counts(docs), "search-counts")
    documents, words = counts.where(F.col("term").isNull()).agg(F.sum("documents"), F.sum("words")).first()
    found = spark.createDataFrame([], "item long, doc_id long, score long")
    for block in item_blocks(item_terms(items, counts)):
        wanted = spark.sparkContext.broadcast(ItemSet(block, documents))

        def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            chosen = wanted.value
            kept: list[list[tuple[int, float, int | None]]] = [[] for _ in chosen.items]
            for batch in batches:
                ids = whole_ids(batch["doc_id"])
                for at in range(0, len(batch), TOGETHER):
                    held = [Counter(terms_of(text)) for text in batch["text"].iloc[at:at + TOGETHER]]
                    lengths = np.array([c.total() for c in held], dtype=np.int64)
                    norms = 100 - 75 + 75 * lengths * documents // words
                    bounds = (sketches(held, norms) @ chosen.cells) * MARGIN
                    falling = np.argsort(-bounds, axis=0)
                    for item, own in enumerate(kept):
                        for doc in falling[:, item].tolist():
                            bound = bounds[doc, item]
                            if bound <= 0 or (len(own) == k and bound < -own[-1][0]):
                                break
                            score = chosen.score(item, held[doc], int(norms[doc]))
                            if score > 0:
                                doc_id = ids[at + doc]
                                own.append((-score, math.inf, None) if doc_id is pd.NA else (-score, int(doc_id), int(doc_id)))
                                own.sort(key=lambda entry: entry[:2])
                                del own[k:]
            rows = [(chosen.items[item], doc_id, -score) for item, own in enumerate(kept) for score, _, doc_id in own]
            yield pd.DataFrame(rows, columns=["item", "doc_id", "score"]).astype({"doc_id": "Int64"})

        found = found.unionByName(written(docs.mapInPandas(best, found.schema), "search-found"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
