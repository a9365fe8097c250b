"""Secret scan: known credential shapes, plus strings that are new to a compressor.

Known shapes are assignments to secret-like names, access-key ids and long
hexadecimal runs. Beyond them, a long string with a letter close behind a sensitive word is
a candidate, and its novelty is measured: a zstandard compressor primed with
an identifier dictionary compresses the text around the candidate with and
without it. Identifiers and words cost few extra bytes; a random secret costs
nearly its own length, and is reported as `novel`.

Spans count code points, end exclusive. A null text is an empty one. Rows are
scanned one by one, so repeated rows give repeated results.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tourneycast.llm.tables import documents

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
MIN_VALUE = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = re.compile(r"passw|pwd|secret|token|key|credential|auth|bearer|private|session|signature|login", re.A | re.I)
REACH = 48
AROUND = 400
NOVELTY = 0.8
LETTERS_NOVELTY = 0.9    # for strings without a digit, which are mostly identifiers and words

# Names common in source code and configuration files, to prime the compressor.
IDENTIFIERS = (
    "password username secret token api_key access_key private_key public_key client_id client_secret "
    "authorization authentication credentials certificate signature session_id request_id user_id account "
    "configuration environment development production localhost database connection timeout endpoint "
    "https://www.example.com http://127.0.0.1 application/json content-type user-agent Bearer Basic "
    "BEGIN PRIVATE KEY END PRIVATE KEY ssh-rsa getElementById addEventListener toString undefined function return "
    "import class public static void main String exception print self None True False null true false "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 00000000-0000-0000-0000-000000000000")


class NoveltyMeter:
    """Marginal compressed bytes of a string, against its surroundings and a dictionary."""

    def __init__(self, dictionary: str = IDENTIFIERS) -> None:
        primed = zstandard.ZstdCompressionDict(dictionary.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False)

    def share(self, text: str, start: int, end: int) -> float:
        """Extra bytes that the string costs, as a share of its length."""
        before, after = text[max(0, start - AROUND):start], text[end:end + AROUND // 4]
        size = lambda s: len(self._compressor.compress(s.encode("utf-8", "replace")))
        return (size(after + before + text[start:end]) - size(after + before)) / (end - start)


def find_secrets(text: str, meter: NoveltyMeter) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret in a text, by start and then kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted(found)
    for m in CANDIDATE.finditer(text):
        value = m.group()
        if not any(c.isalpha() for c in value):
            continue
        least = NOVELTY if any(c.isdigit() for c in value) else LETTERS_NOVELTY
        start, end = m.span()
        if (SENSITIVE.search(text, max(0, start - REACH), start)
                and not any(a < end and start < b for a, _, b in known)
                and meter.share(text, start, end) >= least):
            found.append((start, 3, end))
    return [(a, KINDS[kind], b) for a, kind, b in sorted(found)]


def _listed(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, kind, b in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the known shapes, and all spans, for every row of `docs` (doc_id, text)."""
    counts = [f"n_{kind}" for kind in KINDS]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meter = NoveltyMeter()
        for batch in batches:
            numbers, digests, spans = {kind: [] for kind in KINDS}, [], []
            for text in batch["text"]:
                found = find_secrets(text.as_py() or "", meter)
                for kind in KINDS:
                    numbers[kind].append(sum(k == kind for _, k, _ in found))
                known = _listed([s for s in found if s[1] != "novel"])
                digests.append(hashlib.sha256(known.encode()).hexdigest())
                spans.append(_listed(found))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(numbers[k], pa.int64()) for k in KINDS),
                 pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", *counts, "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id long, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string")


def document_secrets(spark, folder: str) -> DataFrame:
    """Secrets found in every document."""
    return scan_secrets(documents(spark, folder)).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_novel")
