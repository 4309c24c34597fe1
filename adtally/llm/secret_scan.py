"""Secrets in texts: known shapes, and random-looking strings by windowed Shannon entropy.

Known shapes are values assigned to password-like names, access keys and long
hexadecimal strings.  Beyond those, every long run of key characters is read
with a sliding window; its entropy is kept up to date from character counts as
the window moves.  What counts as random depends on the characters a string
uses, and an allow-list suppresses strings that only look random.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Character class of a candidate and the entropy, in bits per character, from which a window is random.
CLASSES = (
    (re.compile(r"[0-9]+"), None),               # plain numbers are never secrets here
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0),
    (re.compile(r"[0-9a-z]+|[0-9A-Z]+"), 3.5),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7),
)
# Strings that are long or varied without being secret.
ALLOWED = re.compile(
    r"""[A-Za-z_/=+-]+                                                                # words, paths, rules
      | [0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}   # UUIDs
      | [0-9/_+-]+                                                                    # dates, numbers
      | (?:[A-Za-z]+|[0-9]{1,8})(?:[-_/=+]+(?:[A-Za-z]+|[0-9]{1,8}))*[-_/=+]*         # words and short numbers
    """, re.VERBOSE)

_WEIGHT = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]


def random_stretches(text: str, threshold: float) -> list[tuple[int, int]]:
    """The parts of `text` covered by windows whose entropy reaches `threshold`."""
    counts: dict[str, int] = {}
    weight, found = 0.0, []
    for i, char in enumerate(text):
        if i >= WINDOW:
            gone = text[i - WINDOW]
            n = counts[gone]
            counts[gone] = n - 1
            weight += _WEIGHT[n - 1] - _WEIGHT[n]
        n = counts.get(char, 0)
        counts[char] = n + 1
        weight += _WEIGHT[n + 1] - _WEIGHT[n]
        start = i + 1 - WINDOW
        if start >= 0 and log2(WINDOW) - weight / WINDOW >= threshold - 1e-9:
            if found and found[-1][1] >= start:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
    return found


def _outside(known: list[tuple[int, int, int]], start: int, end: int) -> Iterator[tuple[int, int]]:
    """The parts of start..end that no known span covers; `known` is sorted."""
    for a, b, _ in known:
        if a >= end:
            break
        if a > start:
            yield start, a
        start = max(start, b)
    if start < end:
        yield start, end


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """Secrets of one text as (start, end, index in KINDS), sorted; offsets are code points."""
    spans = [(m.start(), m.end(), 0) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [(m.start(), m.end(), 1) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), m.end(), 2) for m in HEXADECIMAL.finditer(text)]
    known, names = sorted(spans), {start for start, _, kind in spans if kind == 0}
    for m in CANDIDATE.finditer(text):
        value = m.group()
        if ALLOWED.fullmatch(value):
            continue
        threshold = next(limit for shape, limit in CLASSES if shape.fullmatch(value))
        if threshold is None:
            continue
        for start, end in random_stretches(value, threshold):
            start, end = start + m.start(), end + m.start()
            for a, b in _outside(known, start, end):
                named = a == start and b - a < WINDOW and b in names    # such as db2_ before password=
                if (a, b) == (start, end) or not (named or ALLOWED.fullmatch(text, a, b)):
                    spans.append((a, b, 3))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every document (columns doc_id, text; others are ignored).

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (a digest of the
    spans of the three known shapes) and spans ("kind:start:end", by start and
    kind, comma-joined).  A null text counts as empty.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, joined = ([], [], []), [], []
            for text in batch.column("text"):
                spans = find_spans(text.as_py() or "")
                base = [s for s in spans if s[2] < 3]
                for kind in range(3):
                    counts[kind].append(sum(s[2] == kind for s in base))
                digests.append(hashlib.sha256(_joined(base).encode()).hexdigest())
                joined.append(_joined(spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()),
                 pa.array(joined, pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask_text(text: str | None, mask: str = "[SECRET]") -> str | None:
    """`text` with every secret replaced by `mask`; overlapping secrets get one mask."""
    if text is None or not (spans := find_spans(text)):
        return text
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with the secrets in `text` masked; all other columns and rows stay as they are."""
    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(mask_text)

    return docs.withColumn("text", masked("text"))
