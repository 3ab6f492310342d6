"""Token counts of whole texts under a byte-level BPE vocabulary.

A count needs no token identifiers: a piece starts as one symbol per byte and every
merge removes one symbol. Merging keeps the symbols in a linked list and the
mergeable neighbours in a heap by rank, so a piece of n bytes takes O(n log n)
steps, even one of megabytes without a space.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame, SparkSession

from logtally.llm.pretokens import TextValues, byte_letters
from logtally.llm.texts import map_texts
from logtally.sources.tables import read_table


class MergeRules:
    """The merge ranks and special strings of a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            content = f.read()
        spec = json.loads(content)
        model = spec["model"]
        pre = spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError(f"not a plain byte-level BPE vocabulary: {path}")
        self.digest = hashlib.sha256(content).digest()
        ids = model["vocab"]
        self.first = [ids[letter] for letter in byte_letters()]
        #: (left id, right id) as one number -> (rank of the merge, merged id).
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault(ids[left] << 32 | ids[right], (rank, ids[left + right]))
        self.special = [t["content"] for t in spec.get("added_tokens", [])]

    def __eq__(self, other: object) -> bool:
        return isinstance(other, MergeRules) and self.digest == other.digest

    def __hash__(self) -> int:
        return hash(self.digest)

    def count(self, piece: str) -> int:
        """Symbols left of one piece when no merge applies any more."""
        first, find = self.first, self.merges.get
        symbols = [first[b] for b in piece.encode()]
        n = left = len(symbols)
        heap = []  # rank and left position of each mergeable pair, as one number
        for i in range(n - 1):
            if found := find(symbols[i] << 32 | symbols[i + 1]):
                heap.append(found[0] << 32 | i)
        if not heap:
            return n
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            rank, i = divmod(heappop(heap), 1 << 32)
            j = after[i]
            if j >= n or symbols[i] < 0:
                continue
            found = find(symbols[i] << 32 | symbols[j])
            if not found or found[0] != rank:
                continue  # one of the two has been merged with another neighbour
            merged = symbols[i] = found[1]
            symbols[j] = -1
            left -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if found := find(merged << 32 | symbols[k]):
                    heappush(heap, found[0] << 32 | i)
            h = before[i]
            if h >= 0 and (found := find(symbols[h] << 32 | merged)):
                heappush(heap, found[0] << 32 | h)
        return left


@lru_cache(maxsize=1)
def _counter(rules: MergeRules) -> TextValues:
    """Kept by the worker process from one task to the next."""
    return TextValues(rules.count, sum)


def token_counts(
    docs: DataFrame, vocabulary: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per document.

    ``vocabulary`` is a ``tokenizers`` JSON file of a byte-level BPE, read once by the
    driver. Counts equal that library's without added begin or end tokens; a special
    string inside a text counts as one token, as the library has it. A null or
    empty text has no tokens. Repeated rows are counted each; an empty table gives
    an empty result.
    """
    rules = MergeRules(vocabulary)

    def prepare():
        count = _counter(rules)
        special = regex.compile("|".join(map(regex.escape, sorted(rules.special, key=len, reverse=True))) or r"(?!)")

        def of_text(data: bytes) -> tuple:
            text = data.decode()
            parts = special.split(text)
            n = len(parts) - 1 + sum(map(count, parts))
            return len(data), n, n > limit

        return of_text

    return map_texts(
        docs, {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean"}, prepare, id_column, text_column
    )


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, against a context of 1024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
