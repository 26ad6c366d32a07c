"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

The distinct words of a batch are encoded together. An index maps each mergeable pair to all
its positions in them; ranks are applied in ascending order, each at
all its positions at once, and the pairs that a merge creates join the index. A text's ids
are then those of its words, in order.
"""

from __future__ import annotations

import functools
import hashlib
import json
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm import words as w

#: Bytes of text whose words are encoded together.
BATCH_BYTES = 4 << 20
#: Ranks whose positions are sorted together.
_STRIDE = 1024

# Lone surrogates stand for bytes that no text holds: the end of a stretch, a gap between
# words and special tokens.
_GAP, _SPECIAL = "\udcfe", "\udcf8"
_MARKS = "\udcf8-\udcff"


def _bytes(*values: int) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(values)] = True
    return out


_BLANK = _bytes(10, 32)
_NOT_BLANK = ~_BLANK
#: Bytes that surely don't begin a white-space character, of which some have two or three bytes.
_SOLID = ~_bytes(*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3)
_MIDDLE_OF_WIDE_SPACE = _bytes(0xC2, 0x80, 0x81, 0x9A)
_END_OF_WIDE_SPACE = _bytes(*range(0x80, 0xB0))


def byte_characters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    out = {b: chr(b) for b in printable}
    rest = (b for b in range(256) if b not in out)
    out |= {b: chr(256 + k) for k, b in enumerate(rest)}
    return [out[b] for b in range(256)]


def lone_blanks(data: np.ndarray) -> np.ndarray:
    """Where a space or line break stands between two characters that aren't white space."""
    solid = _SOLID[data]
    wide = np.flatnonzero(_END_OF_WIDE_SPACE[data[1:]] & _MIDDLE_OF_WIDE_SPACE[data[:-1]]) + 1
    ended = solid.copy()
    ended[wide] = False
    return np.flatnonzero(_BLANK[data[1:-1]] & ended[:-2] & solid[2:]) + 1


class Merges:
    """The merge rules of a vocabulary, over token ids."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        names = byte_characters()
        self.first = np.array([vocabulary[c] for c in names], dtype=np.int64)
        self.last = np.array([vocabulary[c + suffix] for c in names], dtype=np.int64)
        self.width = max(vocabulary.values()) + 1
        made = [vocabulary[a + b] for a, b in merges]
        if len(set(made)) < len(made):
            raise ValueError("two merges make the same token; ascending ranks would not give its pairs in order")
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, len(merges))
        self.made = np.array(made, dtype=np.int64)

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair; the number of merges where there is none."""
        key = a * self.width + b
        at = np.searchsorted(self.keys, key)
        return np.where((self.keys[at] == key) & (a >= 0) & (b >= 0), self.ranks[at], len(self.made))

    def encode(self, data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words given as bytes one after another with their sizes, and how many each has."""
        if not len(size):
            return np.zeros(0, "<u4"), size
        # One row of symbols with a gap (-1) before, between and after the words.
        end = np.cumsum(size + 1)
        symbol = np.full(end[-1] + 1, -1, dtype=np.int64)
        inside = np.ones(len(symbol), dtype=bool)
        inside[0], inside[end] = False, False
        symbol[inside] = self.first[data]
        symbol[end - 1] = self.last[data[np.cumsum(size) - 1]]
        after = np.arange(1, len(symbol) + 1)
        before = np.arange(-1, len(symbol) - 1)

        ranks = self.rank(symbol[:-1], symbol[1:])
        at = np.flatnonzero(ranks < len(self.made))
        pool = [(ranks[at], at)]  # positions of pairs beyond the current stride
        for low in range(0, len(self.made), _STRIDE):
            high = low + _STRIDE
            ranks, at = (np.concatenate(x) for x in zip(*pool, strict=True))
            now = ranks < high
            pool = [(ranks[~now], at[~now])]
            ranks, at = ranks[now], at[now]
            order = np.argsort((ranks - low).astype(np.uint16), kind="stable")
            ranks, at = ranks[order], at[order]
            edges = np.flatnonzero(np.diff(ranks, prepend=-1))
            index = {int(ranks[e]): [part] for e, part in zip(edges, np.split(at, edges[1:]), strict=True)} if len(edges) else {}
            for rank in range(low, min(high, len(self.made))):
                lists = index.pop(rank, None)
                if lists is None:
                    continue
                at = lists[0] if len(lists) == 1 else np.concatenate(lists)
                for more, where in self._apply(rank, at, symbol, before, after):
                    soon = more < high
                    if soon.any():
                        for r, p in zip(more[soon].tolist(), where[soon].tolist(), strict=True):
                            index.setdefault(r, []).append(np.array([p]))
                    pool.append((more[~soon], where[~soon]))

        alive = symbol >= 0
        return symbol[alive].astype("<u4"), np.diff(np.cumsum(alive)[end - 1], prepend=0)

    def _apply(self, rank: int, at: np.ndarray, symbol: np.ndarray, before: np.ndarray,
               after: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the pair of this rank wherever it still stands; yield the pairs that arise."""
        ranks = self.pairs[rank]
        left, right = ranks
        at = at[(symbol[at] == left)]
        at = at[symbol[after[at]] == right]
        if not len(at):
            return
        if left == right:  # runs such as "aaa": from the left, without overlap
            at = np.unique(at)
            taken, last = [], -1
            for p in at.tolist():
                if p != last:
                    taken.append(p)
                    last = int(after[p])
            at = np.array(taken)
        gone = after[at]
        symbol[gone] = -2
        symbol[at] = self.made[rank]
        beyond = after[gone]
        after[at] = beyond
        before[beyond] = at
        for a in (before[at], at):
            more = self.rank(symbol[a], symbol[after[a]])
            there = more < len(self.made)
            if there.any():
                yield more[there], a[there]

    @functools.cached_property
    def pairs(self) -> list[tuple[int, int]]:
        out: list[tuple[int, int]] = [(0, 0)] * len(self.made)
        for key, rank in zip(self.keys[:-1].tolist(), self.ranks[:-1].tolist(), strict=True):
            out[rank] = divmod(key, self.width)
        return out


class Codec:
    """Encodes and decodes texts as the vocabulary file's own tokenizer library does.

    Two kinds of file are understood: byte-level vocabularies, where a word keeps the space
    before it, and lower-case ones with a mark at word ends, which drop white space.
    """

    def __init__(self, path: str, rules: type[Merges] = Merges):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix") or ""
        self.lossless = not suffix
        self.merges = rules(model["vocab"], [tuple(m) if isinstance(m, list) else tuple(m.split(" "))
                                             for m in model["merges"]], suffix)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters, other = r"\p{L}+", rf"[^\s\p{{L}}\p{{N}}{_MARKS}]+"
        short = "'s|'t|'re|'ve|'m|'ll|'d|"
        self.words = regex.compile(
            rf"{short} ?{letters}| ?\p{{N}}+| ?{other}|\s+(?![^\s{_MARKS}])|\s+|[{_MARKS}]" if self.lossless
            else rf"{short}{letters}|\p{{N}}|{other}|[{_MARKS}]").findall
        size = max([*model["vocab"].values(), *self.special.values()]) + 1
        tokens = [b""] * size
        back = {c: b for b, c in enumerate(byte_characters())}
        for token, number in model["vocab"].items():
            tokens[number] = bytes(back[c] for c in token.removesuffix(suffix)) + b" " * (bool(suffix) and token.endswith(suffix))
        for token, number in self.special.items():
            tokens[number] = token.encode()
        self.lengths = np.fromiter(map(len, tokens), np.int64, size)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def _normal(self, text: str) -> str:
        """What the vocabulary's words are matched against."""
        for k, special in enumerate(self.special):
            text = text.replace(special, chr(ord(_SPECIAL) + k))
        if self.lossless:
            return text
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
            if "\u03a3" in text:  # lower() looks at a capital sigma's neighbours
                text = text.replace("\u03a3", "\u03c3")
        return text.lower()

    def _stretches(self, block: w.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of stretches of text that no word crosses; the first one of each text."""
        data = block.data
        if not self.lossless:
            at = w.spans(block, _NOT_BLANK)
            return at.start, at.end, at.first
        # A lone space or line break starts a word, and so does what follows a line break.
        # Elsewhere stretches just go on.
        starts = np.zeros(len(data) + 1, dtype=bool)
        alone = lone_blanks(data)
        starts[alone] = True
        starts[alone[data[alone] == 10] + 1] = True
        starts[block.offsets] = True
        start = np.flatnonzero(starts[:-1])
        return start, np.append(start[1:], len(data)), np.searchsorted(start, block.offsets)

    def encode_parts(self, data: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of stretches given as bytes with their sizes, and how many each has."""
        if not len(size):
            return np.zeros(0, "<u4"), size
        marked = np.full(len(data) + len(size), 0xFF, dtype=np.uint8)
        inside = np.ones(len(marked), dtype=bool)
        inside[np.cumsum(size + 1) - 1] = False
        marked[inside] = data
        words = self.words(self._normal(marked.tobytes().decode("utf-8", "surrogateescape")))
        found = np.frombuffer(_GAP.join(words).encode("utf-8", "surrogateescape"), dtype=np.uint8)
        end = np.append(np.flatnonzero(found == ord(_GAP) - 0xDC00), len(found))
        start = np.append(0, end[:-1] + 1)
        mark = found[start]
        _, first, which = np.unique(w.hashes(found, start, end, w.IDENTITY), return_index=True, return_inverse=True)
        length = end[first] - start[first]
        ids, count = self.merges.encode(w.gather(found, start[first], length), length)
        begin = np.cumsum(count) - count
        for k, number in enumerate(self.special.values()):
            ids[begin[which[mark == ord(_SPECIAL) - 0xDC00 + k]]] = number
        count = np.where(mark == 0xFF, 0, count[which])  # the mark that ends a stretch has no ids
        return w.gather(ids, begin[which], count), np.diff(np.cumsum(count)[mark == 0xFF], prepend=0)

    def encode(self, block: w.Block) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if not len(block.data):
            return [b""] * (block.hi - block.lo)
        start, end, texts = self._stretches(block)
        _, first, which = np.unique(w.hashes(block.data, start, end, w.IDENTITY), return_index=True, return_inverse=True)
        length = end[first] - start[first]
        ids, count = self.encode_parts(w.gather(block.data, start[first], length), length)
        begin, count = (np.cumsum(count) - count)[which], count[which]
        total = np.append(0, np.cumsum(count))[texts]
        out = []
        for lo in range(0, len(texts) - 1, 256):  # a few texts at a time: ids take more room than text
            a, b = texts[lo], texts[min(lo + 256, len(texts) - 1)]
            found = w.gather(ids, begin[a:b], count[a:b]).tobytes()
            ends = ((total[lo:lo + 257] - total[lo]) * 4).tolist()
            out += [found[x:y] for x, y in zip(ends, ends[1:], strict=False)]
        return out

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that aren't UTF-8 become replacement characters."""
        number = np.frombuffer(ids, dtype="<u4")
        return w.gather(self.bytes, self.begins[number], self.lengths[number]).tobytes().decode("utf-8", "replace")


@functools.cache
def codec(path: str) -> Codec:
    """The worker's codec for a vocabulary file, which every machine must hold."""
    return Codec(path)


def map_ids(documents: DataFrame, tokenizer_file: str, schema: str,
            rows: Callable[[Codec, list[bytes]], dict[str, list]], id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """Encode every text; ``rows`` makes one value per text for each column of ``schema``."""
    table = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = table.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_file)
        for batch in batches:
            for block in w.blocks(batch.column("text"), BATCH_BYTES):
                found = rows(own, own.encode(block))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(block.lo, block.hi - block.lo), *map(pa.array, found.values())],
                    ["id", *found])

    return table.mapInArrow(run, f"id {kind}, {schema}").withColumnRenamed("id", id_column)


def encode(documents: DataFrame, tokenizer_file: str, **columns: str) -> DataFrame:
    """The id and ``ids`` (array of int) of every document; a null text counts as empty."""
    return map_ids(documents, tokenizer_file, "ids array<int>",
                   lambda _, ids: {"ids": [np.frombuffer(x, "<i4") for x in ids]}, **columns)


def round_trip(documents: DataFrame, tokenizer_file: str, **columns: str) -> DataFrame:
    """Per document its number of tokens and digests of its ids and of the text they decode to."""
    def digests(own: Codec, ids: list[bytes]) -> dict[str, list]:
        return {"n_tokens": [len(x) // 4 for x in ids],
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(own.decode(x).encode()).hexdigest() for x in ids]}

    return map_ids(documents, tokenizer_file, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests,
                   **columns)
