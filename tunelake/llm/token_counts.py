"""Numbers of tokens of whole texts, by merging all words in step.

The distinct words of a batch lie in one ragged array of symbols. In each step every word
merges its own pair of lowest rank, wherever that stands in it, all words at the same time. A
word without a pair left has its final symbols and leaves the array; they are its tokens.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm import bpe
from tunelake.llm import words as w

#: Bytes of text whose words are merged together.
BATCH_BYTES = 4 << 20


class RankSynchronousMerges(bpe.Merges):
    """Merge rules applied to all words at once, each at its own lowest rank."""

    def encode(self, data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(size):
            return np.zeros(0, "<u4"), size
        none = len(self.made)
        ends = np.cumsum(size) - 1
        symbol, final = self.first[data], np.zeros(len(data), dtype=bool)
        symbol[ends], final[ends] = self.last[data[ends]], True
        word = np.repeat(np.arange(len(size)), size)
        rank = np.full(len(data), none)  # of the pair that begins at each symbol
        inner = np.flatnonzero(~final)
        rank[inner] = self.rank(symbol[inner], symbol[inner + 1])
        done = []
        while len(symbol):
            first = np.flatnonzero(np.append(True, final[:-1]))
            length = np.diff(np.append(first, len(symbol)))
            lowest = np.minimum.reduceat(rank, first)
            if (lowest == none).any():
                stay = np.repeat(lowest < none, length)
                done.append((word[~stay], symbol[~stay]))
                symbol, final, word, rank = symbol[stay], final[stay], word[stay], rank[stay]
                length, lowest = length[lowest < none], lowest[lowest < none]
            at = np.flatnonzero(rank == np.repeat(lowest, length))
            # Neighbouring hits are runs such as "aaa": every second one merges, from the left.
            place = np.arange(len(at))
            begins = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, place, 0))
            at = at[(place - begins) % 2 == 0]
            symbol[at] = self.made[rank[at]]
            final[at] = final[at + 1]
            stay = np.ones(len(symbol), dtype=bool)
            stay[at + 1] = False
            symbol, final, word, rank = symbol[stay], final[stay], word[stay], rank[stay]
            at -= np.arange(len(at))  # each merge before it took one symbol away
            for changed in (at, at[at > 0] - 1):
                ended = final[changed]
                rank[changed[ended]] = none
                changed = changed[~ended]
                rank[changed] = self.rank(symbol[changed], symbol[changed + 1])
        owner, symbol = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbol[np.argsort(owner, kind="stable")].astype("<u4"), np.bincount(owner, minlength=len(size))


class Counter(bpe.Codec):
    """Counts tokens as the vocabulary file's own tokenizer library gives them."""

    def __init__(self, path: str):
        super().__init__(path, RankSynchronousMerges)

    def count(self, block: w.Block) -> np.ndarray:
        """The number of tokens of each text."""
        if not len(block.data):
            return np.zeros(block.hi - block.lo, dtype=np.int64)
        start, end, texts = self._stretches(block)
        _, first, which = np.unique(w.hashes(block.data, start, end, w.IDENTITY), return_index=True, return_inverse=True)
        length = end[first] - start[first]
        _, count = self.encode_parts(w.gather(block.data, start[first], length), length)
        return np.diff(np.append(0, np.cumsum(count[which]))[texts])


@functools.cache
def counter(path: str) -> Counter:
    """The worker's counter for a vocabulary file, which every machine must hold."""
    return Counter(path)


def count_tokens(documents: DataFrame, tokenizer_file: str, max_tokens: int = 2048, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per row its id, ``n_bytes`` of text in UTF-8, ``n_tokens`` and whether they exceed ``max_tokens``.

    No begin or end tokens are added, and nothing is cut. A null text counts as empty and has no
    tokens. Repeated rows are counted each, other columns are left out, and a text of any length
    is counted whole: one longer than a batch forms a batch of its own.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(tokenizer_file)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            found = [own.count(block) for block in w.blocks(batch.column("text"), BATCH_BYTES)]
            tokens = np.concatenate([np.zeros(0, np.int64), *found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), sizes, pa.array(tokens), pa.array(tokens > max_tokens)],
                ["id", "n_bytes", "n_tokens", "over_limit"])

    return (rows.mapInArrow(run, f"id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
            .withColumnRenamed("id", id_column))
