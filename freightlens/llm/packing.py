"""Pack tokenised documents into fixed-length training sequences.

Lengths are whole numbers up to the capacity, so the corpus is described by how
many pieces have each length. Packing works on those counts: one step places
all pieces of a length that go to like gaps. The plan it gives has a few rows
per length however large the corpus is, and every piece finds its place from
its length and its number among the pieces of that length.
"""

from __future__ import annotations

import bisect
import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.common import written

PIECE_SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long")
PLAN_SCHEMA = ("length long, first long, pieces long, each long, sequence long, place long")

# Split pattern of byte-level BPE vocabularies of this family.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_encoder(path: str) -> Callable[[str], list[int]]:
    """Gives a text's ids by a byte-level BPE file, mostly several times faster than the file's own library.

    Such a vocabulary writes each byte as one printable character: printable
    ones as themselves, the others from U+0100 upwards.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(0x100 + n): b for n, b in enumerate(b for b in range(256) if b not in set(plain))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): n for token, n in spec["model"]["vocab"].items()
             if token not in special}
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    own = cache(lambda: Tokenizer.from_file(path))

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:  # a run of some hundred thousand spaces or line feeds exceeds its stack
            return own().encode(text, add_special_tokens=False).ids

    return encode


def cut_pieces(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be short."""
    first = n % capacity or capacity
    return [(0, min(first, n))] + [(s, capacity) for s in range(first, n, capacity)]


def token_pieces(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those over ``capacity``.

    ``task`` and ``number`` count the pieces of each length within a task.
    """
    import numpy as np

    path = tokenizer or default_tokenizer()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encode, seen, task = load_encoder(path), {}, TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array(encode(text or "") + [end_id], dtype="<u4")
                for piece, (start, length) in enumerate(cut_pieces(len(ids), capacity)):
                    crc = zlib.crc32(ids[start:start + length].tobytes())
                    number = seen[length] = seen.get(length, -1) + 1
                    rows.append((doc_id, piece, start, length, crc, task, number))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, PIECE_SCHEMA)


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place all pieces given how many there are of each length.

    Lengths above a third of the capacity go at most two to a sequence: from the
    longest down, each takes the longest partner that still fits. Shorter ones,
    again from the longest down, go to the smallest gap that holds them. Each
    row places a run of pieces: pieces ``first`` to ``first + pieces`` of a
    length, ``each`` to a sequence from ``sequence`` on, starting at ``place``.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    used = dict.fromkeys(left, 0)
    plan: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    order: list[int] = []
    next_sequence = 0

    def put(length: int, pieces: int, each: int, sequence: int, place: int) -> None:
        plan.append((length, used[length], pieces, each, sequence, place))
        used[length] += pieces
        left[length] -= pieces

    def leave(gap: int, sequence: int, sequences: int) -> None:
        if gap > 0 and sequences > 0:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(order, gap)
            gaps[gap].append((sequence, sequences))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        if not left[longest]:
            large.pop()
            continue
        at = bisect.bisect_right(large, capacity - longest) - 1
        while at >= 0 and left[large[at]] < (2 if large[at] == longest else 1):
            at -= 1
        if at < 0:
            n = left[longest]
            put(longest, n, 1, next_sequence, 0)
            leave(capacity - longest, next_sequence, n)
        elif large[at] == longest:
            n = left[longest] // 2
            put(longest, 2 * n, 2, next_sequence, 0)
            leave(capacity - 2 * longest, next_sequence, n)
        else:
            partner = large[at]
            n = min(left[longest], left[partner])
            put(longest, n, 1, next_sequence, 0)
            put(partner, n, 1, next_sequence, longest)
            leave(capacity - longest - partner, next_sequence, n)
        next_sequence += n

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(order, length)
            if at == len(order):
                gap, sequence, sequences = capacity, next_sequence, -(-left[length] // (capacity // length))
                next_sequence += sequences
            else:
                gap = order[at]
                sequence, sequences = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap]
                    order.pop(at)
            each = gap // length
            full = min(sequences, left[length] // each)
            if full:
                put(length, full * each, each, sequence, capacity - gap)
                leave(gap - each * length, sequence, full)
            rest = left[length] if full < sequences else 0
            if rest:
                put(length, rest, rest, sequence + full, capacity - gap)
                leave(gap - rest * length, sequence + full, 1)
                full += 1
            leave(gap, sequence + full, sequences - full)
    return plan


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per piece: ``doc_id``, ``piece``, ``start`` (token ids of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. A NULL or empty text is one piece holding only ``end_id``;
    repeated rows are packed each; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = written(token_pieces(docs, capacity, tokenizer, end_id), "pack-pieces")
    counts = pieces.groupBy("length", "task").agg((F.max("number") + 1).alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("shift"))
    # At most one row per possible length reaches the driver.
    lengths = {r["length"]: r["pieces"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = spark.createDataFrame(packing_plan(lengths, capacity), PLAN_SCHEMA)

    numbered = (pieces.join(shifts, ["length", "task"])
                .withColumn("number", F.col("number") + F.col("shift")).drop("shift", "task"))
    # The plan has a few rows per possible length, whatever the corpus.
    placed = numbered.join(F.broadcast(plan.withColumnRenamed("length", "plan_length")),
                           (F.col("length") == F.col("plan_length")) & (F.col("number") >= F.col("first"))
                           & (F.col("number") < F.col("first") + F.col("pieces")))
    nth = F.col("number") - F.col("first")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                         (F.col("place") + nth % F.col("each") * F.col("length")).alias("offset"))
