"""Find secrets in text by pattern and by how badly they compress.

Three patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Beyond them, a string near a sensitive word is reported if
compression learns nothing about it from what surrounds it: its marginal size,
the compressed size of context and string less that of the context alone, stays
close to its length even though the compressor knows the usual identifiers.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.common import id_text, whole_ids

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGNED_LENGTH = 12
KINDS = ("assign", "access", "hex", "novel")

# Words that make the strings around them worth measuring, and how many characters away.
SENSITIVE = ("password", "passwd", "secret", "token", "api_key", "apikey", "credential", "private", "bearer", "auth")
NEAR = 100
SENSITIVE_WORD = re.compile("|".join(SENSITIVE), re.IGNORECASE | re.ASCII)
# A string to measure, without the name that it is assigned to.
CANDIDATE = re.compile(r"(?<![\w+/=.!@#$%^&*~-])(?:[A-Za-z_.-]+=)?([\w+/=.!@#$%^&*~-]{12,})", re.ASCII)
# Identifiers that the compressor knows beforehand.
IDENTIFIERS = (
    "access account address admin api application argument array authorization base64 bearer boolean buffer cache "
    "callback certificate character class client cluster column commit config connection constant container content "
    "context controller cookie credential current database datetime default delete description directory document "
    "element encoding endpoint environment error event example exception export expires false filename function "
    "github handler header hostname https identifier import index instance integer interface iterator json key "
    "language length library license localhost location manager message method module namespace network null number "
    "object option output package parameter parser password path pattern payload permission port private process "
    "property protocol public query reference register release repository request resource response return role "
    "schema secret select server service session setting signature source state static status storage string "
    "subprocess system table target template terminal test text thread timeout timestamp token transaction true type "
    "undefined update username utf-8 value variable version virtual window www.example.com 0123456789 "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ")
CONTEXT_CHARS = 400
# Put before every context: a short one alone would be stored as it is, and a
# string that makes coding it worthwhile would get the credit for that.
PROSE = ("When it rains on Monday, Jack and five of his quick friends walk home by the old mill; they buy bread, "
         "fix a lazy clock, drink some coffee, and give the dog what is left. No van or zebra ever jumps over them. ")
# Marginal bytes per byte from which a string counts as incompressible: random
# letters and digits measure 0.75 to 1.1, identifiers mostly under 0.7.
NOVELTY = 0.75

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """(start, end, kind) of all pattern matches; letter case of the keyword doesn't matter."""
    low = text.lower()
    spans = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    if any(word in low for word in ("passw", "secret", "token", "api")):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    return spans


class NoveltyMeter:
    """Marginal compressed size of a string in its context."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        import zstandard

        known = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.size = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False)

    def __call__(self, before: str, candidate: str, after: str) -> float:
        around = (PROSE + after + before).encode("utf-8", "replace")
        own = candidate.encode("utf-8", "replace")
        return (len(self.size.compress(around + own)) - len(self.size.compress(around))) / len(own)


def novel_spans(text: str, meter: NoveltyMeter, taken: list[Span]) -> list[Span]:
    """Incompressible strings within ``NEAR`` characters of a sensitive word, outside the spans already ``taken``."""
    low, found = text.lower(), []
    if not any(word in low for word in SENSITIVE):
        return found
    words = [m.span() for m in SENSITIVE_WORD.finditer(text)]
    taken = sorted(taken)
    # How far the spans up to each one reach, so that a search finds any that overlaps.
    reach = list(accumulate((end for _, end, _ in taken), max))
    for match in CANDIDATE.finditer(text):
        start, end = match.span(1)
        nearest = bisect_left(words, start - NEAR, key=lambda w: w[1])
        if nearest == len(words) or words[nearest][0] > end + NEAR:
            continue
        before = bisect_left(taken, end, key=lambda span: span[0])
        if (before == 0 or reach[before - 1] <= start) and meter(
                text[max(0, start - CONTEXT_CHARS):start], match[1], text[end:end + CONTEXT_CHARS]) >= NOVELTY:
            found.append((start, end, "novel"))
    return found


def all_spans(text: str | None, meter: NoveltyMeter) -> list[Span]:
    """All spans by start, then by kind in the order of ``KINDS``."""
    base = base_spans(text or "")
    return sorted(base + novel_spans(text or "", meter, base), key=lambda s: (s[0], KINDS.index(s[2])))


def written_out(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, the counts ``n_assign``, ``n_access``, ``n_hex`` and ``n_novel``,
    ``spans`` (``kind:start:end`` in code points, end exclusive, comma-joined)
    and ``base_sha256``, the digest of those that a pattern found. NULL and
    empty texts have no spans; repeated rows stay; an empty table gives an empty
    result.
    """
    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        meter = NoveltyMeter()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = all_spans(text, meter)
                base = written_out([s for s in spans if s[2] != "novel"])
                rows.append((*(sum(s[2] == kind for s in spans) for kind in KINDS),
                             hashlib.sha256(base.encode()).hexdigest(), written_out(spans)))
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
            out.insert(0, "doc_id", whole_ids(batch["doc_id"]))
            yield out

    found = docs.select(id_text(), "text").mapInPandas(
        scanned, "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_novel")


def masked(text: str | None, meter: NoveltyMeter, mask: str = "[SECRET]") -> str | None:
    """``text`` with each secret, or run of overlapping ones, replaced by ``mask``."""
    spans, parts, at = all_spans(text, meter), [], 0
    if not spans:
        return text
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; ``n_chars``, if present, follows the text.

    NULL and empty texts and all other columns stay as they are; repeated rows are masked
    alike; an empty table gives an empty result.
    """
    place = docs.columns.index("text")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter()
        for batch in batches:
            old = batch.column(place)
            new = pa.array([masked(text, meter) for text in old.to_pylist()], old.type)
            yield batch.set_column(place, batch.schema.field(place), new)

    out = docs.mapInArrow(cleaned, docs.schema)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return out
