"""Packing token sequences of a fixed length with few gaps.

Documents are tokenized into pieces of at most the sequence length. Pieces are spread at
random over groups of bounded size, and each group is packed on its own, largest pieces
first. A bin holds three capacities: tokens, documents and attention cost (the sum of
squared lengths). Each piece goes to the bin, among those with room in every dimension,
where it fits best: the largest dot product of its size with the bin's residual, weighted,
or the smallest norm of what would remain.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm import bpe
from tunelake.llm import words as w

def pieces(documents: DataFrame, tokenizer_file: str, max_tokens: int = 4096, end_id: int = 1,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of at most ``max_tokens`` ids of each document's ids, which end in ``end_id``.

    Columns: the id, ``piece`` (from 0), ``start`` (ids before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). A null text counts as empty.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end, most = bpe.codec(tokenizer_file), end_id.to_bytes(4, "little"), 4 * max_tokens
        for batch in batches:
            for block in w.blocks(batch.column("text"), bpe.BATCH_BYTES):
                ids = [x + end for x in own.encode(block)]
                found = [(i, k, most * k // 4, x[most * k:most * (k + 1)])
                         for i, x in enumerate(ids, block.lo) for k in range(-(-len(x) // most))]
                for lo in range(0, len(found), 1000):
                    row, piece, start, part = zip(*found[lo:lo + 1000], strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()),
                         pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in part], pa.int64()),
                         pa.array(part, pa.binary())], ["id", "piece", "start", "length", "ids"])

    out = rows.mapInArrow(cut, f"id {kind}, piece int, start bigint, length bigint, ids binary")
    return out.withColumnRenamed("id", id_column)


def best_fit(lengths: np.ndarray, max_tokens: int, max_documents: int, max_cost: int,
             weights: tuple[float, float, float] = (1.0, 0.05, 0.05), rule: str = "norm") -> np.ndarray:
    """The bin of each piece; ``lengths`` in any order.

    Bins with the same residual are interchangeable, so only distinct residuals compare.
    ``rule`` "norm" takes the bin with the smallest weighted norm of what would remain,
    "dot" the one whose residual has the largest weighted dot product with the piece.
    """
    full = np.array([max_tokens, max_documents, max_cost], dtype=float)
    scale = np.asarray(weights) / full ** 2
    out = np.empty(len(lengths), dtype=np.int64)
    # Open bins by residual tokens; each entry maps (documents, cost) left to bin numbers.
    room: dict[int, dict[tuple[int, int], list[int]]] = {}
    sizes: list[int] = []
    bins = 0

    def put(tokens: int, key: tuple[int, int], number: int) -> None:
        if tokens and key[0] and key[1]:
            if tokens not in room:
                bisect.insort(sizes, tokens)
                room[tokens] = {}
            room[tokens].setdefault(key, []).append(number)

    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        best, chosen = None, None
        # Tokens weigh most: beyond this residual no other dimension can make up the difference.
        for tokens in sizes[bisect.bisect_left(sizes, length):]:
            least = scale[0] * ((tokens - length) ** 2 if rule == "norm" else 0)
            if rule == "norm" and best is not None and least >= best:
                break
            for documents, cost in room[tokens]:
                if cost < length * length:
                    continue
                if rule == "norm":
                    score = least + scale[1] * (documents - 1) ** 2 + scale[2] * (cost - length * length) ** 2
                else:
                    score = -(scale[0] * tokens * length + scale[1] * documents + scale[2] * cost * length * length)
                if best is None or score < best:
                    best, chosen = score, (tokens, (documents, cost))
        if chosen is None:
            number, tokens, (documents, cost) = bins, max_tokens, (max_documents, max_cost)
            bins += 1
        else:
            tokens, (documents, cost) = chosen
            numbers = room[tokens][chosen[1]]
            number = numbers.pop()
            if not numbers:
                del room[tokens][chosen[1]]
                if not room[tokens]:
                    del room[tokens]
                    sizes.pop(bisect.bisect_left(sizes, tokens))
        out[i] = number
        put(tokens - length, (documents - 1, cost - length * length), number)
    return out


def pack(cut: DataFrame, max_tokens: int = 4096, max_documents: int | None = None, max_cost: int | None = None,
         group_pieces: int = 20_000, rule: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``max_tokens``.

    By default documents and attention cost have the room that ``max_tokens`` tokens could
    need at most, so they guide the choice and never forbid it. Rows are dealt at random to
    groups of about ``group_pieces``; each leaves at most a few sequences part-filled.
    Needs a table whose rows don't change when read again.
    """
    documents, cost = max_documents or max_tokens, max_cost or max_tokens ** 2
    groups = -(-cut.count() // group_pieces) or 1
    dealt = cut.withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        number = best_fit(rows["length"].to_numpy(), max_tokens, documents, cost, rule=rule)
        rows = rows.assign(sequence_id=rows["pack_group"].to_numpy() * (1 << 32) + number)
        before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.assign(offset=before).drop(columns="pack_group")

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema)
    return dealt.groupBy("pack_group").applyInPandas(place, f"{kind}, sequence_id bigint, offset bigint")
