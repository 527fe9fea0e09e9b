"""Secrets in texts: known formats, and strings whose characters are spread too evenly to be words.

Candidates are long runs of letters, digits and ``+/_=-``, without the parts that a known format
covers. A window slides over each one and keeps a count per character, so that the Shannon
entropy of every position follows from the one before. What reaches the bound of its character
class is reported, unless an allow-list knows it: words and identifiers, digests named as such,
UUIDs and sample keys aren't secrets.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from turnstile.llm.tables import table

KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
#: Character classes, narrowest first, and the bits per character at which a window is suspicious.
CLASSES = (
    (re.compile(r"[0-9]+"), math.inf),
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0),
    (re.compile(r"[a-z]+|[A-Z]+"), 3.3),
    (re.compile(r"[0-9a-z_-]+|[0-9A-Z_-]+"), 3.6),
    (re.compile(r".+"), 3.8),
)
#: Strings that look random but are no secrets (UUIDs, words and short numbers in a row, samples), and words before a string that say the same.
ALLOWED = re.compile(r"(?:[a-z]+|\d{1,4})(?:[-_/=+](?:[a-z]+|\d{1,4}))+|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|.*example.*|(?:sha\d+|md5)-.*|.*(?:0123456789|abcdefgh).*", re.I | re.S)
ALLOWED_BEFORE = re.compile(r"(?:sha-?\d+|md5|checksum|digest|commit|uuid|integrity)[\"']?\x20*[:=]?\x20*[\"']?\Z", re.I)
#: Letters in the cases of words or of an identifier made of words; what has fewer vowels than LEAST_VOWELS isn't readable.
_WORDS = re.compile(r"[A-Z]+|[a-z]*(?:[A-Z]{1,5}[a-z]{2,}|As|At|By|Id|If|In|Is|My|No|Of|On|Or|To|Up)*[A-Z]{0,5}")
_VOWELS = re.compile(r"[aeiouy]", re.I)
LEAST_VOWELS = 0.25

_TERM = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def suspicious_span(text: str, bound: float) -> tuple[int, int] | None:
    """From the first to the last window whose entropy reaches ``bound`` bits per character."""
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, 0
    for at, character in enumerate(text):
        n = counts.get(character, 0)
        counts[character] = n + 1
        total += _TERM[n + 1] - _TERM[n] if n < WINDOW else 0.0
        if at >= WINDOW:
            n = counts[text[at - WINDOW]]
            counts[text[at - WINDOW]] = n - 1
            total += _TERM[n - 1] - _TERM[min(n, WINDOW)]
        if at >= WINDOW - 1 and math.log2(WINDOW) - total / WINDOW >= bound:
            first = at - WINDOW + 1 if first is None else first
            last = at + 1
    return None if first is None else (first, last)


def _allowed(candidate: str) -> bool:
    words = candidate.isalpha() and _WORDS.fullmatch(candidate) and len(_VOWELS.findall(candidate)) >= LEAST_VOWELS * len(candidate)
    return bool(words or ALLOWED.fullmatch(candidate))


def _blanked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with spaces in place of all spans."""
    out, at = [], 0
    for start, _, end in sorted(spans):
        if end > at:
            start = max(start, at)
            out += [text[at:start], " " * (end - start)]
            at = end
    return "".join(out) + text[at:]


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all secrets, in order; the kind is a place in KINDS."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for m in _CANDIDATE.finditer(_blanked(text, found) if found else text):
        candidate = m[0]
        bound = next(bound for characters, bound in CLASSES if characters.fullmatch(candidate))
        span = suspicious_span(candidate, bound)
        if span and not _allowed(candidate) and not ALLOWED_BEFORE.search(text, max(0, m.start() - 24), m.start()):
            found.append((m.start() + span[0], 3, m.start() + span[1]))
    return sorted(found)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_entropy`` for every row.

    ``spans`` lists all matches as ``kind:start:end`` in code points, end exclusive; an
    assignment's span covers name and value. ``base_sha256`` is over the spans of the three
    known formats alone. Entropy adds spans where no known format matches. Null counts as the
    empty text, which has no spans. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                spans = find_secrets(text.as_py() or "")
                kinds = [s[1] for s in spans]
                base = _joined([s for s in spans if s[1] < 3])
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2), hashlib.sha256(base.encode()).hexdigest(), _joined(spans), kinds.count(3)))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], schema.names)

    rest = T._parse_datatype_string("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_entropy long")
    schema = T.StructType([documents.schema["doc_id"], *rest.fields])
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_spans(table(spark, data_dir, "documents"))
