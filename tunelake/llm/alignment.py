"""Alignment of two tokenizers over a corpus: which of their tokens cover the same bytes.

Every text is tokenized twice. A link is a pair of tokens, one of each vocabulary, that share a
byte. An inverted index holds, for each pair of ids, bitmaps of the documents where it is
linked: one bitmap for each binary digit of its number of links there. Their union tells how many
documents hold the pair, and their population counts, weighted by digit, its links. The pairs'
totals over the corpus then go back to the documents through the same bitmaps.

Documents are indexed in blocks of bounded size, each with bitmaps of its own, so a pair that is
in every document is spread like all others.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm import bpe
from tunelake.llm import words as w
from tunelake.llm.shared import keep
from tunelake.llm.token_counts import RankSynchronousMerges

#: Text of one block in bytes, and most documents that its bitmaps number.
BLOCK_BYTES, BLOCK_DOCUMENTS = 8 << 20, 1 << 16

MEASURES = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "groups_sha256": "string"}


@dataclass
class Bitmaps:
    """Bitmaps of documents, one for each pair. Only bytes that hold a bit are kept."""

    sizes: np.ndarray  # bytes kept for each pair
    places: np.ndarray  # where in the bitmap each of them stands
    bits: np.ndarray

    @classmethod
    def of(cls, pair: np.ndarray, document: np.ndarray, pairs: int) -> Bitmaps:
        """From occurrences sorted by pair, then document, each once."""
        return cls._union(pair, document >> 3, np.left_shift(1, document & 7).astype(np.uint8), pairs)

    @classmethod
    def _union(cls, pair: np.ndarray, places: np.ndarray, bits: np.ndarray, pairs: int) -> Bitmaps:
        first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (places[1:] != places[:-1]))[:len(pair)])
        merged = np.bitwise_or.reduceat(bits, first) if len(first) else bits
        return cls(np.bincount(pair[first], minlength=pairs).astype(np.uint32), places[first].astype(np.uint16), merged)

    @property
    def pair(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def counts(self) -> np.ndarray:
        """How many documents each bitmap holds."""
        ends = np.append(0, np.cumsum(np.bitwise_count(self.bits), dtype=np.int64))[np.append(0, np.cumsum(self.sizes, dtype=np.int64))]
        return np.diff(ends)

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Every bit as its pair and document."""
        at, bit = np.nonzero(np.unpackbits(self.bits[:, None], axis=1, bitorder="little"))
        return self.pair[at], self.places[at].astype(np.int64) * 8 + bit


def union(planes: list[Bitmaps]) -> Bitmaps:
    """For each pair, the documents in any of its bitmaps."""
    pair = np.concatenate([x.pair for x in planes])
    places = np.concatenate([x.places for x in planes])
    order = np.lexsort((places, pair))
    return Bitmaps._union(pair[order], places[order], np.concatenate([x.bits for x in planes])[order], len(planes[0].sizes))


def planes_of(pair: np.ndarray, document: np.ndarray, times: np.ndarray, pairs: int) -> list[Bitmaps]:
    """A bitmap of each binary digit of how often each pair is linked in each document."""
    return [Bitmaps.of(pair[on], document[on], pairs)
            for digit in range(max(1, int(times.max(initial=0)).bit_length())) for on in [(times >> digit) & 1 == 1]]


@dataclass
class Stretches:
    """Distinct stretches of text with their tokens, groups and links."""

    sound: np.ndarray  # whether both vocabularies give back the stretch's own bytes
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    links: np.ndarray  # pairs of ids, as a * 2^32 + b, stretch by stretch
    groups: list[bytes]  # as text, a semicolon after each


class Aligner:
    """A byte-level vocabulary (a), which sees a space before the text, and a piece vocabulary (b), which adds one."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        self.a = bpe.Codec(byte_file, RankSynchronousMerges)
        self.a.special = {}  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("a piece goes on across the start of a word")
        pieces = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in enumerate(pieces)]
        self.b_bytes, self.b_begins, self.b_lengths = _table(pieces)
        # Every id as text with each mark that may follow it.
        largest = max(len(self.a.lengths), len(pieces))
        self.written, self.begins, self.lengths = _table([b"%d%c" % (i, mark) for mark in b",|;" for i in range(largest)])
        self.largest = largest

    def align(self, data: np.ndarray, size: np.ndarray) -> Stretches:
        """Tokens of stretches that follow a space each, given as bytes with their sizes."""
        ends = np.cumsum(size)
        text = data.tobytes()
        b = self.b.encode([text[i:j] for i, j in zip((ends - size).tolist(), ends.tolist(), strict=True)], num_threads=1)
        n_b = np.fromiter(map(len, b), np.int64, len(b))
        b = np.fromiter(itertools.chain.from_iterable(b), np.int64, n_b.sum())
        spaced = np.insert(data, ends - size, 32)
        a, n_a = self.a.encode_parts(spaced, size + 1)
        a = a.astype(np.int64)

        # The pieces' bytes against those of the text; a byte vocabulary always gives them back.
        given = self.b_lengths[b]
        own = np.diff(np.append(0, np.cumsum(given))[np.append(0, np.cumsum(n_b))])
        sound = own == size + 1
        same = w.gather(self.b_bytes, self.b_begins[b], given)
        if not sound.all():
            spaced, same = spaced[np.repeat(sound, size + 1)], same[np.repeat(sound, own)]
        differ = np.searchsorted(np.cumsum((size + 1)[sound]), np.flatnonzero(spaced != same), "right")
        sound[np.flatnonzero(sound)[differ]] = False
        a, b = a[np.repeat(sound, n_a)], b[np.repeat(sound, n_b)]
        n_a, n_b = np.where(sound, n_a, 0), np.where(sound, n_b, 0)

        # Between two neighbouring ends of either kind lies exactly one link.
        a_end, b_end = np.cumsum(self.a.lengths[a]), np.cumsum(self.b_lengths[b])
        ends = np.union1d(a_end, b_end)
        at_a, at_b = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
        both = (a_end[at_a] == ends) & (b_end[at_b] == ends) if len(ends) else np.zeros(0, bool)
        stretch = np.repeat(np.arange(len(size)), n_a)[at_a]
        return Stretches(sound, n_a, n_b, np.bincount(stretch[both], minlength=len(size)),
                         np.bincount(stretch, minlength=len(size)), (a[at_a] << 32) + b[at_b],
                         self._write(a, b, at_a[both], at_b[both], n_a + n_b))

    def _write(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, n: np.ndarray) -> list[bytes]:
        """The groups of each stretch, from the places of their last tokens and the stretch's number of tokens.

        Ids have commas between them, a bar between the kinds and a semicolon after each group.
        """
        in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        out = np.empty(len(a) + len(b), dtype=np.int64)
        out[np.arange(len(a)) + np.repeat(last_b + 1 - in_b, in_a)] = a
        out[np.arange(len(b)) + np.repeat(last_a + 1, in_b)] = b
        out[last_a + last_b + 1 - in_b] += self.largest
        out[last_a + last_b + 1] += 2 * self.largest
        length = self.lengths[out]
        ends = np.append(0, np.cumsum(length))[np.append(0, np.cumsum(n))].tolist()
        text = w.gather(self.written, self.begins[out], length).tobytes()
        return [text[i:j] for i, j in itertools.pairwise(ends)]


def _table(values: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All values in a row, where each begins, and their lengths."""
    lengths = np.fromiter(map(len, values), np.int64, len(values))
    return np.frombuffer(b"".join(values), np.uint8), np.cumsum(lengths) - lengths, lengths


@functools.cache
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The worker's aligner for two vocabulary files, which every machine must hold."""
    return Aligner(byte_file, piece_file)


def _stretches(block: w.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of the parts between single spaces, where no token of either vocabulary goes on."""
    cut = bpe.lone_blanks(block.data)
    cut = cut[block.data[cut] == 32]
    edges = np.append(block.offsets, block.offsets - 1)  # a space at either end of a text stays in it
    cut = cut[~np.isin(cut, edges)]
    texts = np.flatnonzero(np.diff(block.offsets))
    start = np.sort(np.append(block.offsets[texts], cut + 1))
    end = np.sort(np.append(block.offsets[texts + 1], cut))
    return start, end, np.searchsorted(block.offsets, start, "right") - 1


def _index_block(own: Aligner, block: w.Block) -> dict[str, object]:
    """Measures of the block's documents, its pairs with their totals, and their bitmaps."""
    start, end, text = _stretches(block)
    _, place, part = np.unique(w.hashes(block.data, start, end, w.IDENTITY), return_index=True, return_inverse=True)
    size = end[place] - start[place]
    known = own.align(w.gather(block.data, start[place], size), size)
    documents = block.hi - block.lo
    whole = np.ones(documents, dtype=bool)
    whole[text[~known.sound[part]]] = False
    part, text = part[whole[text]], text[whole[text]]
    ends = np.searchsorted(text, np.arange(documents + 1))
    sums = {name: np.diff(np.append(0, np.cumsum(getattr(known, name)[part]))[ends])
            for name in ("n_a", "n_b", "n_groups", "n_links")}
    groups = list(map(known.groups.__getitem__, part.tolist()))
    digests = [hashlib.sha256(b"".join(groups[i:j])[:-1]).hexdigest() if i < j else "" for i, j in itertools.pairwise(ends.tolist())]

    # How often each stretch stands in each document, then the same for pairs.
    pairs, pair = np.unique(known.links, return_inverse=True)
    places, times = np.unique(part * documents + text, return_counts=True)
    part, document = np.divmod(places, max(documents, 1))
    links = known.n_links[part]
    begins = np.cumsum(known.n_links) - known.n_links
    key = w.gather(pair, begins[part], links) * documents + np.repeat(document, links)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    times = np.add.reduceat(np.repeat(times, links)[order], first) if len(first) else times[:0]
    pair, document = np.divmod(key[first], max(documents, 1))
    held = np.unique(pair)  # pairs of documents left out have no link
    planes = planes_of(np.searchsorted(held, pair), document, times, len(held))
    return {**sums, "groups_sha256": digests, "pairs": pairs[held], "n_docs": union(planes).counts(),
            "links": sum(x.counts() << digit for digit, x in enumerate(planes)), "planes": planes}


_PLANE = pa.struct([("sizes", pa.binary()), ("places", pa.binary()), ("bits", pa.binary())])


def index(documents: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """One row for each block of documents: their ids and measures, and the inverted index of its pairs.

    Null and empty texts have no tokens, nor have texts that one of the vocabularies doesn't give
    back byte by byte. Repeated rows are documents of their own.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, number = aligner(byte_file, piece_file), TaskContext.get().partitionId() << 32
        for ids, texts in _gathered(batches):
            found = _index_block(own, next(w.blocks(texts, 1 << 62)))
            columns = {"block": [number], "id": pa.ListArray.from_arrays([0, len(ids)], ids)}
            columns |= {name: [found[name]] for name in (*MEASURES, "pairs", "n_docs", "links")}
            columns["planes"] = pa.array([[{"sizes": x.sizes.tobytes(), "places": x.places.tobytes(), "bits": x.bits.tobytes()}
                                           for x in found["planes"]]], pa.list_(_PLANE))
            yield pa.RecordBatch.from_pydict(columns)
            number += 1

    measures = ", ".join(f"{name} array<{t}>" for name, t in MEASURES.items())
    return rows.mapInArrow(run, f"block bigint, id array<{kind}>, {measures}, pairs array<bigint>, n_docs array<bigint>, "
                                "links array<bigint>, planes array<struct<sizes: binary, places: binary, bits: binary>>")


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Ids and texts of a task in blocks of bounded size; one longer text forms a block of its own."""
    held, size = [], 0
    for batch in batches:
        for block in w.blocks(batch.column("text"), BLOCK_BYTES, BLOCK_DOCUMENTS):
            part = batch.slice(block.lo, block.hi - block.lo)
            if held and (size + len(block.data) > BLOCK_BYTES or sum(map(len, held)) + len(part) > BLOCK_DOCUMENTS):
                yield _columns(held)
                held, size = [], 0
            held.append(part)
            size += len(block.data)
    if held:
        yield _columns(held)


def _columns(held: list[pa.RecordBatch]) -> tuple[pa.Array, pa.Array]:
    table = pa.Table.from_batches(held).combine_chunks()
    return tuple(table[name].combine_chunks() if table[name].num_chunks != 1 else table[name].chunk(0) for name in ("id", "text"))


def count_pairs(indexed: DataFrame) -> DataFrame:
    """Per linked pair ``a_id``, ``b_id``: ``n_docs`` with it, ``n_links`` in the corpus, and whether no
    other ``a_id`` has more links with that ``b_id`` (``best``; several may tie)."""
    counts = (indexed.select(F.inline(F.arrays_zip("pairs", "n_docs", "links"))).groupBy("pairs")
              .agg(F.sum("n_docs").alias("n_docs"), F.sum("links").alias("n_links"))
              .select(F.shiftright("pairs", 32).alias("a_id"), F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1)).alias("b_id"),
                      "n_docs", "n_links"))
    return counts.withColumn("best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b_id")))


def _return_scores(block: pa.Table, scores: pa.Table) -> pa.Table:
    """Add up in each document the totals of its pairs."""
    row = block.to_batches()[0].slice(0, 1)
    ids = row.column("id").flatten()
    scores = scores.sort_by("pairs")  # in the order of the block's own pairs
    total, best = scores["n_links"].to_numpy(), scores["best"].to_numpy()
    count_sum, n_best = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    for digit, plane in enumerate(row.column("planes").flatten().to_pylist()):
        pair, document = Bitmaps(*(np.frombuffer(plane[x], t) for x, t in (
            ("sizes", np.uint32), ("places", np.uint16), ("bits", np.uint8)))).documents()
        np.add.at(count_sum, document, total[pair] << digit)
        np.add.at(n_best, document, best[pair].astype(np.int64) << digit)
    return pa.table({"id": ids, **{x: row.column(x).flatten() for x in MEASURES}, "n_best": n_best, "count_sum": count_sum})


def align(documents: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """How the tokens of two vocabularies lie against each other in every document.

    Columns: the id; ``n_a`` and ``n_b`` tokens; ``n_groups``, the parts between bytes where tokens of
    both kinds end; ``n_links``; ``groups_sha256``, a digest of the groups' ids; ``n_best``, links of
    pairs that are the best of their b id in the corpus; ``count_sum``, the corpus-wide links of the
    pair of each link, added up. Documents without tokens have zeros and an empty digest.
    """
    indexed = keep(index(documents, byte_file, piece_file, id_column, text_column), "pair_index")
    kind = indexed.schema["id"].dataType.elementType.simpleString()
    scores = count_pairs(indexed).select((F.shiftleft("a_id", 32) + F.col("b_id")).alias("pairs"), "n_links", "best")
    asked = indexed.select(F.col("block").alias("asking"), F.explode("pairs").alias("pairs")).join(scores, "pairs")
    measures = ", ".join(f"{name} {t}" for name, t in MEASURES.items())
    return (indexed.select("block", "id", *MEASURES, "planes").groupBy("block").cogroup(asked.groupBy("asking"))
            .applyInArrow(_return_scores, f"id {kind}, {measures}, n_best bigint, count_sum bigint")
            .withColumnRenamed("id", id_column))
