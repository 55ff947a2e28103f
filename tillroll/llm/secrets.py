"""Finding secrets in texts: known formats, and strings that look random.

Three formats are searched by pattern. Beyond them, every long run of encoding
characters takes a battery of randomness tests: chi-squared uniformity over the
alphabet of its inferred encoding, the runs test and the serial correlation.
A run that the tests don't tell from random characters is then weighed against
ordinary prose, whose letters repeat far more; as longer runs tell more, they
get smaller p-values and larger weights in the false-discovery control of their
document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.words import in_pieces
from tillroll.session import read_table

# Kind, pattern, the group that must be long enough, and its least length.
FORMATS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
KINDS = (*(kind for kind, *_ in FORMATS), "random")
# What a text must hold for the first format to be worth a search.
ASSIGN_NAMES = ("passw", "secret", "token", "api")
LONG_HEX = re.compile(r"[0-9a-f]{24}")

LEAST_RUN = 20
ENCODED = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST_RUN)
# '=' only pads the end of an encoding; elsewhere it stands between a name and its value.
PADDED = re.compile(r"[A-Za-z0-9+/_-]+=*")
# Encodings from narrow to wide; a run has the first whose alphabet covers it.
ALPHABETS = (
    "0123456789", "0123456789abcdef", "0123456789ABCDEF", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789abcdefghijklmnopqrstuvwxyz", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-",
)
# How often the letters a to z stand in English prose, in percent.
LETTER_PERCENT = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3,
                  9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.07)
RANDOM_LEVEL = 0.01
FALSE_DISCOVERY_RATE = 0.01


def _prose_repeat(alphabet: str) -> float:
    """The chance that two letters of prose are the same, given that the alphabet
    has them; 0 for digits alone, which are numbers rather than secrets."""
    shares = [share for letter, share in zip("abcdefghijklmnopqrstuvwxyz", LETTER_PERCENT) if letter in alphabet.lower()]
    return sum(x * x for x in shares) / sum(shares) ** 2 if shares else 0.0


PROSE_REPEAT = {alphabet: _prose_repeat(alphabet) for alphabet in ALPHABETS}


def format_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the known formats, each searched on its own
    from left to right without overlaps. Matches that are too short are dropped."""
    found = []
    lower = text.lower()
    worth = (any(name in lower for name in ASSIGN_NAMES), "AKIA" in text, LONG_HEX.search(text))
    for kind, (_, pattern, group, least) in enumerate(FORMATS):
        if worth[kind]:
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text)
                      if m.end(group) - m.start(group) >= least]
    return found


def _normal_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(run: str) -> tuple[float, float]:
    """Two p-values of a run of characters: that random characters of its
    encoding look no more regular, and that prose looks no more random."""
    run = run.rstrip("=")
    used = set(run)
    alphabet = next((a for a in ALPHABETS if used <= set(a)), None)
    n = len(run)
    if alphabet is None or n < 8 or not PROSE_REPEAT[alphabet]:
        return 0.0, 1.0
    k = len(alphabet)
    at = np.array([alphabet.index(c) for c in run], float)
    counts = np.bincount(at.astype(int), minlength=k)
    chi = k / n * float((counts ** 2).sum()) - n
    uniform = _normal_tail((chi - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n))
    high = at >= k / 2
    a, b = int(high.sum()), int(n - high.sum())
    mean = 2 * a * b / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs = 2 * _normal_tail(abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / spread)
    centred = at - at.mean()
    serial = 2 * _normal_tail(abs(float((centred[1:] * centred[:-1]).sum()) / max(float((centred ** 2).sum()), 1e-9))
                              * math.sqrt(n))
    excess = n * max(k * PROSE_REPEAT[alphabet] - 1, 0.0)
    prose = _normal_tail((k - 1 + excess - chi) / math.sqrt(2 * (k - 1) + 4 * excess))
    return min(1.0, 3 * min(uniform, runs, serial)), prose


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of the runs long enough to be tested, names and values apart."""
    for m in ENCODED.finditer(text):
        for part in PADDED.finditer(text, *m.span()):
            if part.end() - part.start() >= LEAST_RUN:
                yield part.span()


def random_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the runs declared random, at the false-discovery
    rate within this text; a run's weight is its share of the tested characters."""
    tested = []
    for start, end in candidates(text):
        random, prose = randomness(text[start:end])
        tested.append((prose if random >= RANDOM_LEVEL else 1.0, start, end))
    total = sum(end - start for _, start, end in tested)
    ranked = sorted((p * total / (len(tested) * (end - start)), start, end) for p, start, end in tested)
    passed = max((i for i, (p, *_) in enumerate(ranked, 1) if p <= FALSE_DISCOVERY_RATE * i / len(ranked)), default=0)
    return [(start, len(FORMATS), end) for _, start, end in ranked[:passed]]


def secret_spans(text: str | None) -> list[tuple[int, int, int]]:
    """All spans in order of start, then kind. Random runs that touch a span of a
    known format add nothing and are left out."""
    if not text:
        return []
    known = format_spans(text)
    return sorted(known + [x for x in random_spans(text)
                           if not any(x[0] < end and start < x[2] for start, _, end in known)])


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every whole text: ``doc_id`` and ``spans``, an array of kind,
    start and end in code points, the end exclusive.

    A missing or empty text has no spans; repeated rows are searched each.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(text)]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(kind))],
                                             ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping
    secrets become one mark. All rows and columns stay."""
    at = docs.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            texts = batch.column("text").to_pylist()
            for i, text in enumerate(texts):
                parts, done = [], 0
                for start, _, end in secret_spans(text):
                    if start >= done:
                        parts += [text[done:start], mark]
                    done = max(done, end)
                if parts:
                    texts[i] = "".join(parts) + text[done:]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(redact, docs.schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of secrets by format for every document of the ``documents`` table,
    with their places and a digest of those of the known formats."""
    def placed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *map(count, KINDS[:3]),
        F.sha2(placed(F.filter("spans", lambda x: x["kind"] != "random")), 256).alias("base_sha256"),
        placed(F.col("spans")).alias("spans"),
    )
