"""Remove passages that an earlier document already has, byte for byte.

Every 50-byte window of a text has an anchor: among its 12-byte strings the one
with the lowest hash. Equal windows have equal anchors, so windows are dealt to
buckets by anchor, as chunks of neighbouring windows that share one, and no match
is lost between buckets. Each bucket sorts the suffixes of its chunks by
difference covers; windows that start with the same 50 bytes are then neighbours,
and comparing adjacent prefixes finds the first document that has each window.

Before that, a task keeps one copy of equal chunks: documents other than the first
to have a chunk need no search, so a passage that countless documents share
reaches its bucket once per task.

An anchor that is common amid different text would still fill one bucket. Its chunks
are dealt by longer keys instead: the anchor with the bytes on its left, and again with
those on its right, one of which a shared window has in full. Where such a key is common
too, each window is dealt by its own content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.suffix_array import suffix_ranks

WINDOW = 50
ANCHOR = 12
# Bytes next to an anchor that a shared window has on one side at least.
BESIDE = (WINDOW - ANCHOR) // 2
PLACE_BITS = 20
# Text that a task gathers before it deals out chunks, and text per bucket.
TASK_BYTES = 16 << 20
BUCKET_BYTES = 2 << 20
REFS_AT_ONCE = 20_000
# Bytes of different chunks from which on a key is too common for one bucket.
COMMON_BYTES = 4 * BUCKET_BYTES
SEPARATOR = b"\xff"  # does not occur in UTF-8

MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number; ``data`` has eight spare bytes."""
    return np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))


def mixed(*parts: np.ndarray) -> np.ndarray:
    key = np.zeros(len(parts[0]), dtype=np.uint64)
    for part, multiplier in zip(parts, MULTIPLIERS):
        key = (key ^ part) * multiplier
        key ^= key >> np.uint64(31)
    return key


def chunks(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, anchor place and anchor hash of the chunks of one text."""
    count = len(data) - WINDOW + 1
    if count <= 0:
        return (np.empty(0, dtype=np.int64),) * 4
    if count > 1 << PLACE_BITS - 1:
        # Long texts go in parts; a window's anchor depends on the window alone.
        step, parts = 1 << PLACE_BITS - 1, []
        for at in range(0, count, step):
            start, end, place, anchor = chunks(data[at:at + step + WINDOW - 1])
            parts.append((start + at, end + at, place, anchor))
        return tuple(map(np.concatenate, zip(*parts)))
    words = words_at(np.frombuffer(data + bytes(8), dtype=np.uint8))
    grams = len(data) - ANCHOR + 1
    hashes = mixed(words[:grams], words[ANCHOR - 8:][:grams])
    low = np.uint64((1 << PLACE_BITS) - 1)
    lowest = (hashes & ~low) | np.arange(grams, dtype=np.uint64)
    width, span = WINDOW - ANCHOR + 1, 1
    while 2 * span <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    lowest = np.minimum(lowest[:count], lowest[width - span:][:count])
    start = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    end = np.append(start[1:], count) + WINDOW - 1
    return start, end, (lowest[start] & low).astype(np.int64) - start, (lowest[start] >> np.uint64(PLACE_BITS)).astype(np.int64)


def beside_anchor(words: np.ndarray, start: np.ndarray, end: np.ndarray, place: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Chunks with ``BESIDE`` more bytes on the right (``shift`` 0) or left (``-BESIDE``) of the anchor, and keys of both."""
    at = start + place + shift
    inside = np.flatnonzero((at >= start) & (at + ANCHOR + BESIDE <= end))
    return inside, mixed(*(words[at[inside] + n] for n in (0, 8, 16, ANCHOR + BESIDE - 8)))


def bucket_keys(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(PLACE_BITS)).astype(np.int64)


def listed(keys: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Whether each key is in the sorted ``common``."""
    return common[np.searchsorted(common, keys).clip(max=len(common) - 1)] == keys


def dealt_keys(data: bytes, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The chunks of a text, those of common anchors by longer keys; ``common`` is sorted."""
    start, end, place, anchor = chunks(data)
    hot = listed(anchor, common) if len(common) else np.zeros(len(anchor), dtype=bool)
    if not hot.any():
        return start, end, place, anchor
    parts = [(start[~hot], end[~hot], place[~hot], anchor[~hot])]
    start, end, place = start[hot], end[hot], place[hot]
    words, single = words_at(np.frombuffer(data + bytes(8), dtype=np.uint8)), np.zeros(len(start), dtype=bool)
    for shift in (0, -BESIDE):
        inside, keys = beside_anchor(words, start, end, place, shift)
        keys = bucket_keys(keys)
        crowded = listed(keys, common)
        single[inside[crowded]] = True
        own = inside[~crowded]
        parts.append((start[own], end[own], place[own], keys[~crowded]))
    count = (end - start - WINDOW + 1)[single]
    at = np.repeat(start[single] - np.cumsum(count) + count, count) + np.arange(count.sum())
    keys = mixed(mixed(*(words[at + n] for n in (0, 8, 16, 24))), *(words[at + n] for n in (32, 40, WINDOW - 8)))
    parts.append((at, at + WINDOW, np.repeat((start + place)[single], count) - at, bucket_keys(keys)))
    return tuple(map(np.concatenate, zip(*parts)))


def common_keys(docs: DataFrame, total: int, common_bytes: int) -> np.ndarray:
    """Sorted keys that stand for more than ``common_bytes`` of different chunks, or for half of that at least.

    A task leaves out keys with few bytes in its text; over all tasks, that hides at most half of
    ``common_bytes`` of a key. There are at most as many keys as the chunks have such halves.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, found, size = [], [], 0

        def crowded(keys: np.ndarray, length: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            names, which = np.unique(keys, return_inverse=True)
            sums = np.bincount(which, length, len(names))
            return names[sums >= least], sums[sums >= least].astype(np.int64), (sums >= least)[which]

        def flush() -> pd.DataFrame:
            least = size * common_bytes / (2 * total)
            number = np.concatenate([np.full(len(f[0]), n) for n, f in enumerate(found)])
            start, end, place, anchor = (np.concatenate([f[c] for f in found]) for c in range(4))
            own = np.flatnonzero(crowded(anchor, end - start, least)[2])
            # Equal chunks reach a bucket once, so only different ones count.
            different = {texts[n][a:b]: i for i, n, a, b in zip(
                own.tolist(), number[own].tolist(), start[own].tolist(), end[own].tolist())}
            own = np.fromiter(different.values(), np.int64, len(different))
            length, place = (end - start)[own], place[own]
            data = np.frombuffer(b"".join(different) + bytes(8), dtype=np.uint8)
            at = np.cumsum(length) - length
            keys = [crowded(anchor[own], length, least)[:2]]
            for shift in (0, -BESIDE):
                inside, longer = beside_anchor(words_at(data), at, at + length, place, shift)
                keys.append(crowded(bucket_keys(longer), length[inside], least)[:2])
            names, sums = map(np.concatenate, zip(*keys))
            return pd.DataFrame({"key": names, "bytes": sums})

        for batch in batches:
            for text in batch["text"]:
                texts.append(text.encode("utf-8", "replace"))
                found.append(chunks(texts[-1]))
                size += len(texts[-1])
                if size >= TASK_BYTES:
                    yield flush()
                    texts, found, size = [], [], 0
        if size:
            yield flush()

    counted = docs.select("text").where(F.octet_length("text") >= WINDOW).mapInPandas(count, "key long, bytes long")
    common = counted.groupBy("key").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") >= common_bytes / 2)
    return np.sort(common.select("key").toPandas()["key"].to_numpy(dtype=np.int64))


def packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers as differences, byte planes apart, compressed."""
    import zstandard

    planes = [np.diff(c.astype("<i8"), prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns]
    return zstandard.compress(b"".join(planes), 3)


def unpacked(data: bytes, columns: int) -> list[np.ndarray]:
    import zstandard

    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(columns, 8, -1)
    return [np.cumsum(np.ascontiguousarray(plane.T).view("<i8").ravel()) for plane in planes]


def deal_chunks(docs: DataFrame, buckets: int, common: np.ndarray) -> DataFrame:
    """Rows for the buckets: distinct chunks with who has them, and chunks known to be repeats."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        texts, found, size, turn = [], [], 0, 0

        def flush() -> Iterator[pd.DataFrame]:
            nonlocal turn
            number = np.concatenate([np.full(len(f[1]), n) for n, f in enumerate(found)])
            ids = np.array([f[0] for f in found], dtype=np.int64)[number]
            start, end, place, anchor = (np.concatenate([f[c] for f in found]) for c in range(1, 5))
            bucket = anchor % buckets
            order = np.argsort(bucket, kind="stable")
            edges = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0))
            for low, high in zip(edges.tolist(), [*edges[1:].tolist(), len(order)]):
                own = order[low:high]
                known: dict[bytes, int] = {}
                content = np.array([known.setdefault(texts[n][a:b], len(known)) for n, a, b in zip(
                    number[own].tolist(), start[own].tolist(), end[own].tolist())], dtype=np.int64)
                first = np.full(len(known), np.iinfo(np.int64).max)
                np.minimum.at(first, content, ids[own])
                repeat = ids[own] > first[content]
                places = np.zeros(len(known), dtype=np.int64)
                places[content] = place[own]
                refs = own[~repeat]
                rows = [(int(bucket[own[0]]), zstandard.compress(b"".join(known), 3),
                         packed(np.fromiter(map(len, known), np.int64), places),
                         packed(content[~repeat], ids[refs], start[refs]))]
                if repeat.any():
                    turn += 1
                    refs = own[repeat]
                    # Nothing is left to search for these, so any bucket can take them.
                    rows.append(((int(ids[refs[0]]) + turn) % buckets, None, None,
                                 packed(ids[refs], start[refs], end[refs])))
                yield pd.DataFrame(rows, columns=["bucket", "chunks", "lengths", "refs"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                data = text.encode("utf-8", "replace")
                texts.append(data)
                found.append((doc_id, *dealt_keys(data, common)))
                size += len(data)
                if size >= TASK_BYTES:
                    yield from flush()
                    texts, found, size = [], [], 0
        if size:
            yield from flush()

    whole = docs.select(F.col("doc_id").cast("long"), "text").where(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= WINDOW))
    return whole.mapInPandas(deal, "bucket long, chunks binary, lengths binary, refs binary")


def maybe_shared(data: np.ndarray, start: np.ndarray, length: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Chunks whose anchor, with the bytes on one side of it, occurs in another chunk too."""
    words, shared = words_at(data), np.zeros(len(start), dtype=bool)
    for shift in (0, -BESIDE):
        inside, keys = beside_anchor(words, start, start + length, place, shift)
        _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
        shared[inside[count[which] > 1]] = True
    return shared


def first_documents(data: np.ndarray, start: np.ndarray, length: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of the chunks, the first document that has it, and where each chunk's windows begin."""
    count = length - WINDOW + 1
    begin = np.cumsum(count) - count
    chunk = np.repeat(np.arange(len(start)), count)
    at = start[chunk] + np.arange(len(chunk)) - begin[chunk]
    names = np.cumsum(np.bincount(data, minlength=256) > 0)[data[:-8]]
    order = np.argsort(suffix_ranks(names, WINDOW)[at], kind="stable")
    words, new = words_at(data), np.zeros(len(order), dtype=bool)
    new[:1] = True
    for n in (*range(0, WINDOW - 8, 8), WINDOW - 8):
        prefix = words[at[order] + n]
        new[1:] |= prefix[1:] != prefix[:-1]
    runs = np.flatnonzero(new)
    out = np.empty(len(order), dtype=np.int64)
    out[order] = np.repeat(np.minimum.reduceat(first[chunk[order]], runs), np.diff(np.append(runs, len(order))))
    return out, begin


def search_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
    """Removed spans of all documents in one bucket, each coded as 256 * start + length."""
    import zstandard

    known: dict[bytes, int] = {}
    places, refs, ids, codes = [], [], [], []
    for row in bucket.itertuples():
        if row.chunks is None:
            doc, start, end = unpacked(row.refs, 3)
            ids.append(doc)
            codes.append(start * 256 + end - start)
            continue
        text = zstandard.decompress(row.chunks)
        lengths, place = unpacked(row.lengths, 2)
        ends = np.cumsum(lengths)
        content = []
        for a, b, p in zip((ends - lengths).tolist(), ends.tolist(), place.tolist()):
            n = known.setdefault(text[a:b], len(known))
            if n == len(places):
                places.append(p)
            content.append(n)
        own, doc, start = unpacked(row.refs, 3)
        refs.append((np.array(content)[own], doc, start))
    if refs:
        content, doc, start = map(np.concatenate, zip(*refs))
        length = np.fromiter(map(len, known), np.int64, len(known))
        first, last = np.full(len(known), np.iinfo(np.int64).max), np.full(len(known), np.iinfo(np.int64).min)
        np.minimum.at(first, content, doc)
        np.maximum.at(last, content, doc)
        data = np.frombuffer(SEPARATOR.join(known) + bytes(8), dtype=np.uint8)
        at = np.cumsum(length + 1) - length - 1
        live = np.flatnonzero(maybe_shared(data, at, length, np.array(places)) | (first < last))
        number = np.full(len(known), -1)
        number[live] = np.arange(len(live))
        texts = list(known)
        data = np.frombuffer(SEPARATOR.join([texts[n] for n in live.tolist()]) + bytes(8), dtype=np.uint8)
        del known, texts
        length = length[live]
        earliest, begin = first_documents(data, np.cumsum(length + 1) - length - 1, length, first[live])
        wanted = np.flatnonzero(number[content] >= 0)
        for low in range(0, len(wanted), REFS_AT_ONCE):
            own = wanted[low:low + REFS_AT_ONCE]
            chunk = number[content[own]]
            count = length[chunk] - WINDOW + 1
            ref = np.repeat(np.arange(len(own)), count)
            window = np.arange(len(ref)) - (np.cumsum(count) - count)[ref]
            gone = earliest[begin[chunk[ref]] + window] < doc[own[ref]]
            ref, window = ref[gone], window[gone]
            if len(ref):
                new = np.append(True, (ref[1:] != ref[:-1]) | (window[1:] != window[:-1] + 1))
                opens, closes = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(ref)) - 1
                ids.append(doc[own[ref[opens]]])
                codes.append((start[own[ref[opens]]] + window[opens]) * 256 + window[closes] - window[opens] + WINDOW)
    empty = np.empty(0, dtype=np.int64)
    return pd.DataFrame({"doc_id": np.concatenate([empty, *ids]), "span": np.concatenate([empty, *codes])})


def removed_runs(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs that coded spans cover together."""
    spans = np.sort(spans)
    start, end = spans >> 8, np.maximum.accumulate((spans >> 8) + (spans & 255))
    new = np.append(True, start[1:] > end[:-1])[:len(spans)]
    return start[new], end[np.append(np.flatnonzero(new)[1:], len(spans)) - 1] if len(spans) else end


def remove_repeats(docs: DataFrame, with_text: bool = True, common_bytes: int = COMMON_BYTES) -> DataFrame:
    """Remove each byte covered by a 50-byte string that also starts in a document with a smaller id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` (of the remaining bytes) and, ``with_text``, ``kept``, those bytes. A NULL text
    is empty, texts under 50 bytes stay whole, rows without ``doc_id`` match
    nothing, rows with the same id never match each other, and an empty table
    gives an empty result. Keys with about ``common_bytes`` of different text are split.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = deal_chunks(docs, max(1, -(-total // BUCKET_BYTES)), common_keys(docs, max(1, total), common_bytes))
    spans = (dealt.groupBy("bucket").applyInPandas(search_bucket, "doc_id long, span long")
             .groupBy("doc_id").agg(F.collect_list("span").alias("spans")))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        shrink = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            data = [shrink.compress((text or "").encode("utf-8", "replace")) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "data": data})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        grow = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for packed_text, spans in zip(batch["data"], batch["spans"]):
                data = grow.decompress(packed_text) if packed_text else b""
                start, end = removed_runs(np.array([] if spans is None else spans, dtype=np.int64))
                kept = b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(data)]))
                rows.append((len(data), len(data) - len(kept), len(start), hashlib.sha256(kept).hexdigest(), kept))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out if with_text else out.drop(columns="kept")

    texts = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pack, "doc_id long, data binary")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return texts.join(spans, "doc_id", "left").mapInPandas(cut, schema + ", kept binary" * with_text)
