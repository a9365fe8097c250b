"""Token counts of a byte-level BPE tokenizer without tokenizing every text.

Such a tokenizer first cuts a text into pre-tokens (about one per word) and then
each pre-token into pieces, whatever stands around it. So the pieces of every
distinct pre-token are counted once for the whole corpus, joined to how often each
document has it, and summed. No token ids are kept.

Added tokens such as an end-of-text mark count as one token wherever their string
occurs in a text, which is the library's default. A null text has no tokens. Every
row of the input gives a row, repeated ids and null ids included.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourneycast.llm.tables import documents
from tourneycast.llm.terms import row_sums, sparse_rows, term_blocks, with_codes

# The split pattern of byte-level BPE tokenizers.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Scripts that still grow: whether such a character is a letter depends on a library's Unicode version.
RARE_SCRIPT = r"[\U00010000-\U0001EFFF\U00020000-\U0010FFFF]"
CONTEXT = 1024


class PreTokenizer:
    """Cuts texts into pre-tokens as the tokenizer of a `tokenizers` JSON file does."""

    def __init__(self, definition: str) -> None:
        self._definition, self._library = definition, None
        parts = json.loads(definition)
        steps = parts["pre_tokenizer"] or {}
        added = parts.get("added_tokens") or []
        if (parts["normalizer"] or steps.get("type") != "ByteLevel" or steps.get("add_prefix_space") or not steps.get("use_regex", True)
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        names = sorted((t["content"] for t in added), key=len, reverse=True)
        self._added = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self._cut, self._rare = regex.compile(PRE_TOKEN), regex.compile(RARE_SCRIPT)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_library": None}

    def _plain(self, text: str) -> list[str]:
        if text.isascii() or not self._rare.search(text):
            return self._cut.findall(text)
        self._library = self._library or load_tokenizer(self._definition)
        return [text[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def __call__(self, text: str) -> list[str]:
        if not self._added or not self._added.search(text):
            return self._plain(text)
        found = []
        for i, part in enumerate(self._added.split(text)):
            found += [part] if i % 2 else self._plain(part)
        return found


def load_tokenizer(definition: str):
    """The library's tokenizer, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def piece_counter(definition: str) -> Callable[[list[str]], np.ndarray]:
    """A function that tells how many pieces each pre-token has."""
    tokenizer = load_tokenizer(definition)
    return lambda terms: np.array([len(x) for x in tokenizer.encode_batch(terms, add_special_tokens=False)], np.int64)


def count_tokens(docs: DataFrame, definition: str, limit: int = CONTEXT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens) for every row of `docs` (doc_id, text).

    `definition` is the content of a `tokenizers` JSON file.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    blocks = term_blocks(docs.select("doc_id", "text", size), PreTokenizer(definition))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = {c: batch[c][i] for c in batch.schema.names}
                pointers, codes, counts = sparse_rows(block)
                yield pa.RecordBatch.from_arrays(
                    [block["doc_id"].values, block["n_bytes"].values, pa.array(row_sums(pointers, codes * counts).astype(np.int64))],
                    ["doc_id", "n_bytes", "n_tokens"])

    return (with_codes(blocks, partial(piece_counter, definition)).mapInArrow(add_up, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every document; `tokenizer` is a JSON file, by default the 50k byte-level one in TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return count_tokens(documents(spark, folder), file.read())
