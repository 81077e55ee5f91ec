"""Near duplicates by SimHash fingerprints and BK-trees.

Documents link when their 64-bit fingerprints differ in a few bits. Two such
fingerprints agree in at least one of ``radius + 1`` bit blocks, so a shard holds
the fingerprints with one value of one block, and each shard has its own
BK-tree: children hang off their parent by integer Hamming distance, and a
search follows only the edges within the radius.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import WORD_PATTERN, written
from freightlens.llm.components import connected_components

FINGERPRINT_BITS = 64
# A shard with more fingerprints than this is split into slices of about this
# size, and every pair of slices is searched by a task of its own.
SLICE_SIZE = 1024
# Tree nodes with this many fingerprints or fewer are compared directly.
LEAF_SIZE = 32

_WORD = re.compile(WORD_PATTERN)
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash over word shingles: a bit is 1 if set in over half the shingle hashes."""
    import xxhash

    words = _WORD.findall((text or "").translate(_LOWER) if text and not text.isascii() else (text or "").lower())
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    shingles = map(" ".join, zip(*(words[n:] for n in range(shingle_words)))) if len(words) >= shingle_words \
        else [" ".join(words)]
    hashes = np.fromiter((digest(s, seed) for s in shingles), dtype="<u8")
    set_bits = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 15):
        block = hashes[start:start + (1 << 15)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of whole texts."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words, seed) for t in batch["text"]], dtype="<u8").view("<i8")
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": bits})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(hashed, "doc_id long, fingerprint long")


def distances(bits: np.ndarray, other: np.uint64) -> np.ndarray:
    return np.bitwise_count(bits ^ other)


class BKTree:
    """BK-tree over distinct fingerprints; small nodes keep theirs in a plain array."""

    def __init__(self, bits: np.ndarray, numbers: np.ndarray | None = None):
        self.numbers = np.arange(len(bits)) if numbers is None else numbers
        self.bits, self.children = bits, None
        if len(bits) <= LEAF_SIZE:
            return
        away = distances(bits[1:], bits[0])
        self.children = {int(d): BKTree(bits[1:][away == d], self.numbers[1:][away == d]) for d in np.unique(away)}
        self.bits, self.numbers = bits[:1], self.numbers[:1]

    def search(self, queries: np.ndarray, radius: int, at: np.ndarray | None = None) -> Iterator[tuple]:
        """Arrays of (query number, fingerprint number) within ``radius``, found for all queries at once."""
        at = np.arange(len(queries)) if at is None else at
        if not len(at):
            return
        away = np.bitwise_count(queries[at][:, None] ^ self.bits[None, :])
        query, found = np.nonzero(away <= radius)
        yield at[query], self.numbers[found]
        for edge, child in (self.children or {}).items():
            near = np.abs(away[:, 0].astype(int) - edge) <= radius
            yield from child.search(queries, radius, at[near])


def spanning_links(bits: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` that connect what all such links connect, fewer than there are fingerprints."""
    parent = list(range(len(bits)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    tree = BKTree(bits)
    for queries, found in tree.search(bits, radius):
        once = queries < found
        for a, b in zip(queries[once].tolist(), found[once].tolist()):
            x, y = root(a), root(b)
            if x != y:
                parent[max(x, y)] = min(x, y)
                links.append((a, b))
    return links


def near_links(distinct: DataFrame, radius: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``radius`` bits apart.

    ``distinct`` has one row per ``fingerprint`` with its ``node`` id.
    """
    edges = [FINGERPRINT_BITS * n // (radius + 1) for n in range(radius + 2)]
    blocks = F.array(*[
        F.struct(F.lit(n).alias("block"),
                 F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"))
        for n, (low, high) in enumerate(zip(edges, edges[1:]))])
    sharded = distinct.select("node", "fingerprint", F.inline(blocks))
    sizes = sharded.groupBy("block", "value").agg(F.ceil(F.count("*") / SLICE_SIZE).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    sliced = (sharded.join(sizes.where("slices > 1"), ["block", "value"], "left")
              .withColumn("slices", F.coalesce("slices", F.lit(1))).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
              .withColumn("shard", F.struct("block", "value", F.least("own", "other").alias("low"),
                                            F.greatest("own", "other").alias("high"))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in whole_shards(batches):
            bits = shard["fingerprint"].to_numpy().astype("<i8").view("<u8")
            nodes = shard["node"].to_numpy()
            links = spanning_links(bits, radius)
            if links:
                a, b = np.array(links).T
                yield pd.DataFrame({"a": nodes[a], "b": nodes[b]})

    return (sliced.select(F.xxhash64("shard").alias("shard"), "node", "fingerprint")
            .repartition("shard").sortWithinPartitions("shard")
            .mapInPandas(search, "a long, b long"))


def whole_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut sorted batches into one frame per shard."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        shard = batch["shard"].to_numpy()
        starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
        for low, high in zip(starts, [*starts[1:], len(batch)]):
            part = batch.iloc[low:high]
            if kept and kept[-1]["shard"].iat[0] != part["shard"].iat[0]:
                yield pd.concat(kept) if len(kept) > 1 else kept[0]
                kept = []
            kept.append(part)
    if kept:
        yield pd.concat(kept) if len(kept) > 1 else kept[0]


def near_duplicates(docs: DataFrame, radius: int = 4, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints link at ``radius`` or fewer differing bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` reachable over links. NULL and wordless texts have
    fingerprint zero and link like any other; rows that repeat stay repeated; an
    empty table gives an empty result; a row without ``doc_id`` keeps a NULL id
    and takes no part in choosing the component's.
    """
    marked = written(fingerprints(docs, shingle_words, seed), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"),
                       "distinct-fingerprints")
    groups = connected_components(near_links(distinct, radius))
    named = (distinct.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (marked.join(named, "fingerprint", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each(docs: DataFrame, radius: int = 4, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest id stays.

    Texts without words are near duplicates of each other; rows that repeat the id that stays
    all stay, as do rows without an id; an empty table gives an empty result.
    """
    groups = near_duplicates(docs, radius, shingle_words, seed)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
