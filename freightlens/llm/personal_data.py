"""Find personal data by form, and unseen identifiers by the words before them.

E-mail addresses, IP addresses, payment cards and phone numbers are recognised by
their form. They are the seeds of a bootstrap: the one or two words before them
are lexical patterns, and a pattern that mostly introduces known identifiers is
trusted. Strings that trusted patterns introduce become known as well, wherever
they occur, and support further patterns, until a pass finds nothing new. Patterns
and identifiers form a graph that Spark scores; identifiers are stored as digests.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import written

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Anchored where a run of digits starts, which keeps long runs from being searched again and again.
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[^0-9]+")

# A string that could be an identifier: a word with digits or an at sign and the groups of digits after it.
CANDIDATE = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*(?:\x20[0-9]\S*)*")
LEAST_DIGITS = 4
PUNCTUATION = "\"'`()[]{}<>.,;:!?#*=|"
# Characters before a string in which its pattern's words are looked for; longer words are no pattern.
PATTERN_CHARS = 80

# Share of a pattern's occurrences that must introduce known identifiers, and how many different ones.
CONFIDENCE = 0.8
SUPPORT = 3
# Bits of the filter that tells which word pairs to count; a full filter only means more counting.
FILTER_BITS = 1 << 22
CHUNK_BITS = 1 << 15  # as many as Spark's bitmaps have
COUNTED_PATTERNS = 200_000

Span = tuple[int, int]


def emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_PART))
        done = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", done)


def ip_addresses(text: str) -> Iterator[Span]:
    for match in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match.groups()]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield match.span()


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def cards(text: str) -> Iterator[Span]:
    for match in CARD.finditer(text):
        digits = DIGITS.sub("", match[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield match.span()


def phones(text: str) -> Iterator[Span]:
    for match in PHONE.finditer(text):
        if 9 <= len(DIGITS.sub("", match[0])) <= 15:
            yield match.span()


def known_spans(text: str) -> dict[str, list[Span]]:
    """Spans of each kind, left to right and without overlap within a kind."""
    if not re.search(r"[0-9@]", text):
        return {kind: [] for kind in KINDS}
    return {kind: list(find(text)) for kind, find in zip(KINDS, (emails, ip_addresses, cards, phones))}


def candidate_spans(text: str, known: list[Span]) -> Iterator[Span]:
    """Other strings that look like identifiers, clear of the ``known`` spans, which are in order."""
    taken = iter([*known, (len(text) + 1, len(text) + 1)])
    low, high = next(taken)
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        start += len(match[0]) - len(match[0].lstrip(PUNCTUATION))
        end -= len(match[0]) - len(match[0].rstrip(PUNCTUATION))
        while high <= start:
            low, high = next(taken)
        if start < end <= low and ("@" in text[start:end] or len(DIGITS.sub("", text[start:end])) >= LEAST_DIGITS):
            yield start, end


def plain(word: str) -> str:
    return word.strip(PUNCTUATION).lower()


def patterns_before(text: str, start: int) -> list[str]:
    """The last word and the last two words before a string."""
    cut = max(0, start - PATTERN_CHARS)
    words = text[cut:start].split()
    if cut and words and not text[cut].isspace():
        del words[0]
    last = [word for word in map(plain, words[-2:]) if word]
    return [" ".join(last[n:]) for n in range(len(last))]


def digest(identifier: str) -> bytes:
    """Stands for an identifier, so that none is written outside the documents."""
    return hashlib.blake2b("".join(identifier.lower().split()).encode("utf-8", "replace"), digest_size=12).digest()


def span_list(kind: str, spans: list[Span]) -> list[str]:
    return [f"{kind}:{start}:{end}" for start, end in spans]


SCANNED = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, base string, "
           "strings array<struct<start: int, end: int, seed: boolean, identifier: binary, patterns: array<string>>>")
STRING = ("start", "end", "seed", "identifier", "patterns")


def scan(docs: DataFrame) -> DataFrame:
    """The spans known by form in each document, and all strings for the graph with their patterns."""
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.list_(pa.struct(list(zip(
            STRING, (pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.list_(pa.string()))))))]
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                text = text or ""
                found = known_spans(text)
                base = ",".join(entry for kind in KINDS for entry in span_list(kind, found[kind]))
                seeds = sorted({span for spans in found.values() for span in spans})
                others = list(candidate_spans(text, merged(seeds)))
                strings = [dict(zip(STRING, (start, end, seed, digest(text[start:end]), patterns_before(text, start))))
                           for seed, spans in ((True, seeds), (False, others)) for start, end in spans]
                rows.append((*(len(found[kind]) for kind in KINDS), hashlib.sha256(base.encode()).hexdigest(), base, strings))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=[
                "doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "base", "strings"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scanned, SCANNED)


def merged(spans: list[Span]) -> list[Span]:
    """Sorted spans with overlapping ones joined."""
    out: list[Span] = []
    for start, end in spans:
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def filter_place(pattern: str) -> int:
    return zlib.crc32(pattern.encode("utf-8", "replace")) % FILTER_BITS


def pattern_totals(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each of ``patterns`` occurs in the documents, whatever follows it."""
    place = F.pmod(F.crc32(F.encode("pattern", "utf-8")), F.lit(FILTER_BITS))
    chunks = patterns.groupBy(F.floor(place / CHUNK_BITS).alias("chunk")).agg(
        F.bitmap_construct_agg(place % CHUNK_BITS).alias("bits"))
    held = np.zeros((FILTER_BITS // CHUNK_BITS, CHUNK_BITS // 8), dtype=np.uint8)
    for chunk, bits in chunks.collect():
        held[chunk] = np.frombuffer(bits, dtype=np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(held.ravel())

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, counts = np.unpackbits(wanted.value, bitorder="little").tobytes(), Counter()

        def frame() -> pd.DataFrame:
            return pd.DataFrame({"pattern": list(counts), "total": list(counts.values())})

        for batch in batches:
            for text in batch["text"]:
                words = [plain(word) for word in (text or "").split()]
                found = Counter(words)
                found.update(f"{a} {b}" for a, b in zip(words, words[1:]))
                for pattern, n in found.items():
                    if bits[filter_place(pattern)]:
                        counts[pattern] += n
                if len(counts) > COUNTED_PATTERNS:
                    yield frame()
                    counts.clear()
        if counts:
            yield frame()

    partial = docs.select("text").mapInPandas(counted, "pattern string, total long")
    return partial.groupBy("pattern").agg(F.sum("total").alias("total"))


def discover(docs: DataFrame, strings: DataFrame) -> DataFrame:
    """Identifiers that are no seeds but that trusted patterns introduce.

    ``strings`` holds one row per string of a document. A pattern scores the share
    of its occurrences that introduce known identifiers; an identifier scores the
    chance that any of its trusted patterns is right.
    """
    edges = (strings.select("identifier", "seed", F.explode("patterns").alias("pattern"))
             .groupBy("pattern", "identifier").agg(F.max("seed").alias("known"), F.count(F.lit(1)).alias("n")))
    # A pattern of few identifiers can never gain enough support.
    shared = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("identifiers"), F.sum("n").alias("used")).where(
        F.col("identifiers") >= SUPPORT)
    shared = written(shared.select("pattern", "used"), "pii-patterns")
    totals = written(shared.join(pattern_totals(docs, shared), "pattern", "left").select(
        "pattern", F.greatest("total", "used").alias("total")), "pii-totals")
    edges = written(edges.join(totals, "pattern"), "pii-edges")
    known, before = edges.where("known").count(), -1
    while known > before:
        trusted = edges.groupBy("pattern", "total").agg(
            F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("hits"),
            F.count_if("known").alias("support")).where(
            (F.col("support") >= SUPPORT) & (F.col("hits") >= CONFIDENCE * F.col("total")))
        doubts = trusted.select("pattern", (1 - F.col("hits") / (F.col("total") + 1)).alias("doubt"))
        scored = edges.join(doubts, "pattern").groupBy("identifier").agg((1 - F.product("doubt")).alias("score"))
        found = scored.where(F.col("score") >= CONFIDENCE).select(
            "identifier", F.lit(True).alias("found"))
        edges = written(edges.join(found, "identifier", "left").select(
            "pattern", "identifier", "n", "total", (F.col("known") | F.col("found").isNotNull()).alias("known")),
            "pii-edges")
        known, before = edges.where("known").count(), known
    return edges.where("known").select("identifier").distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the spans known by form, and
    ``base_sha256``, the digest of their list; ``spans``, that list
    (``kind:start:end`` in code points, end exclusive, comma-joined) followed by the
    strings that trusted patterns found, as kind ``context``; and ``n_context``. NULL and empty
    texts have no spans; repeated rows stay; an empty table gives an empty result.
    """
    scanned = written(scan(docs).withColumn("row", F.monotonically_increasing_id()), "pii-scan")
    strings = scanned.select("row", F.explode("strings").alias("s")).select("row", "s.*")
    extra = (strings.where(~F.col("seed")).join(discover(docs, strings), "identifier")
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("extra")))
    nothing = F.array().cast("array<string>")
    listed = F.coalesce(F.transform("extra", lambda s: F.concat(F.lit("context:"), s["start"], F.lit(":"), s["end"])), nothing)
    base = F.when(F.col("base") == "", nothing).otherwise(F.array("base"))
    return scanned.drop("strings").join(extra, "row", "left").select(
        "doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", F.array_join(F.concat(base, listed), ",").alias("spans"),
        F.size(listed).cast("long").alias("n_context"))
