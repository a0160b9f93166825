"""Count byte-pair encoding (BPE) tokens without materializing them.

Each piece of text starts as a linked list with one symbol per byte. The lowest-ranked adjacent pair is popped from a heap
and merged until no ranked pair remains. The count is the initial symbols minus the merges; token ids are never looked up.
"""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from stallwatch.llm.words import map_texts

# Unicode whitespace, which is Python's definition minus four control characters.
_WHITESPACE_CHARS = "".join(
    filter(str.isspace, map(chr, (*range(0x1C), *range(0x20, 0x3001))))
)
_LATIN_WORD_PATTERN = r" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7f])"
# Byte-level tokenizers split at every boundary this pattern finds, plus some others.
_CHUNK_PATTERN = re.compile(
    f"{_LATIN_WORD_PATTERN}| ?[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+(?![^{_WHITESPACE_CHARS}])|[{_WHITESPACE_CHARS}]+"
)
_MOST_REMEMBERED = 600_000
_LONGEST_REMEMBERED = 40


def count_bpe_tokens(piece: str, ranks: dict[tuple[str, str], int]) -> int:
    """Return the number of symbols left in `piece` after all merges. Equal pairs are merged leftmost first."""
    symbols = [*piece, None]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(piece)))
    heap = [
        (ranks[pair], left, pair)
        for left, pair in enumerate(pairwise(piece))
        if pair in ranks
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        _, left, (first, second) = heappop(heap)
        right = next_index[left]
        if symbols[left] != first or symbols[right] != second:
            continue
        symbols[left], symbols[right] = first + second, None
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        num_merges += 1
        for start, end in ((prev_index[left], left), (left, next_index[left])):
            if (rank := ranks.get(pair := (symbols[start], symbols[end]))) is not None:
                heappush(heap, (rank, start, pair))
    return len(piece) - num_merges


class _ChunkCountCache(dict):
    """Bounded cache of token counts per chunk, computed on first access."""

    def __init__(self, ranks: dict[tuple[str, str], int]):
        super().__init__()
        self._ranks = ranks
        # Classify letters and digits with the tokenizer's own tables, which may use a different Unicode version.
        self._splitter = ByteLevel(add_prefix_space=False)

    def __missing__(self, chunk: str) -> int:
        count = sum(
            count_bpe_tokens(piece, self._ranks)
            for piece, _ in self._splitter.pre_tokenize_str(chunk)
        )
        if len(chunk) <= _LONGEST_REMEMBERED:
            if len(self) >= _MOST_REMEMBERED:
                self.clear()
            self[chunk] = count
        return count


class TokenCounter:
    """Counts tokens using a byte-level BPE file from the `tokenizers` library; other tokenizer types are rejected.

    No tokens are added, and there is no truncation or padding. A special token appearing in a text counts as one token.
    """

    def __init__(self, tokenizer_path: str):
        spec = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported_options += map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
        unsupported_options += [
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ]
        if (
            model.get("type") != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer"
            )
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._chunks = _ChunkCountCache(
            {tuple(pair): rank for rank, pair in enumerate(merges)}
        )
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def count(self, text: str) -> int:
        """Return the total number of tokens in `text`."""
        segments = self._special.split(text)
        segment_counts = (
            sum(map(self._chunks.__getitem__, _CHUNK_PATTERN.findall(segment)))
            for segment in segments
        )
        return sum(segment_counts) + len(segments) - 1


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an `n_tokens` column without a shuffle. The tokenizer file is read once on the driver and broadcast.

    Null or empty texts have 0 tokens, duplicate rows get the same count, and an n-byte word takes O(n log n) time.
    """
    # Workers keep broadcast values across tasks, so the chunk count cache is reused too.
    # Serialize the counter with cloudpickle, since a broadcast would pickle its class by reference instead of by value.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(TokenCounter(tokenizer_path))}
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        if "counter" not in broadcast_state.value:
            broadcast_state.value["counter"] = cloudpickle.loads(
                broadcast_state.value["pickled"]
            )
        return pa.array(
            map(broadcast_state.value["counter"].count, texts.to_pylist()), pa.int64()
        )

    return docs.withColumn("n_tokens", map_texts(count_tokens, "bigint"))
