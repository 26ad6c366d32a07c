"""Language-model scores from a weighted backoff automaton.

The model is an interpolated word model. Its states are the words and the pairs of words of
the corpus; an arc adds the log probability of the next word after the state's words. Where a
state has no arc for a word, its failure arc adds a backoff weight and leads to the state of
the shorter context. The root knows every word of the corpus by its count, and spells out
others letter by letter, so no text is impossible.

Every run of two or three words of the corpus has an arc, so the model grows with the corpus.
It is never in one place: runs are named by hashes and dealt into parts by them. Documents are
dealt into blocks. Each block tells the parts, once, which runs it holds and how often the
corpus gains them from it. The parts add up and answer with the counts alone, in the order in
which the block named its runs, and these are the automaton that its texts are traversed with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm import labelled
from tunelake.llm import words as w
from tunelake.llm.shared import keep

#: Text of one block of documents, and text whose runs make up one part of the model, in bytes.
BLOCK_BYTES, PART_BYTES = 8 << 20, 8 << 20
#: Bytes that name a word, that name a run of words within its part, and of a count.
WORD_BYTES, RUN_BYTES, COUNT_BYTES = 8, 5, 6
#: Taken off every word count for words not met yet, and pseudo-counts of the shorter context in spelling.
DISCOUNT, SPELL_PRIOR = 0.5, 5.0
#: Pseudo-counts of the shorter context in runs of two and of three words. A single word is followed
#: by many others, so what follows it says less.
PRIOR = {2: 3000.0, 3: 20.0}

#: The hash that stands for the end of a text, and its spelling, a byte that no text holds.
END = w.mix(np.array([1], dtype=np.uint64))[0]
_END_BYTES = b"\xff"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct word of a task's texts with its count, a few batches at a time."""
    for batch in batches:
        for block in w.blocks(batch.column("text"), BLOCK_BYTES):
            at = w.spans(block, w.NOT_SPACE)
            _, first, n = np.unique(w.hashes(block.data, at.start, at.end), return_index=True, return_counts=True)
            size = at.end[first] - at.start[first]
            letters = w.gather(w.LOWER[block.data], at.start[first], size)
            ends = np.append(0, np.cumsum(size)).astype(np.int32)
            spelled = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
            if len(n):
                yield pa.RecordBatch.from_arrays([spelled, pa.array(n)], ["spelled", "n"])
            yield pa.RecordBatch.from_arrays([pa.array([_END_BYTES]), pa.array([block.hi - block.lo])], ["spelled", "n"])


@dataclass
class Spelling:
    """Log10 probabilities of a word's bytes, each after the two before it."""

    runs: np.ndarray
    log3: np.ndarray
    log2: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, runs: np.ndarray, n: np.ndarray) -> Spelling:
        """From counts of byte runs of three, as 24-bit numbers; 0 stands before and 255 after a word."""
        order = np.argsort(runs)
        runs, n = runs[order], n[order].astype(float)
        pair = np.bincount(runs & 0xFFFF, n, 1 << 16).reshape(256, 256)
        single = (pair.sum(0) + 0.5) / (pair.sum() + 128)
        p2 = ((pair + SPELL_PRIOR * single) / (pair.sum(1, keepdims=True) + SPELL_PRIOR)).ravel()
        context = np.bincount(runs >> 8, n, 1 << 16)
        p3 = (n + SPELL_PRIOR * p2[runs & 0xFFFF]) / (context[runs >> 8] + SPELL_PRIOR)
        return cls(runs, np.log10(p3), np.log10(p2), np.log10(SPELL_PRIOR / (context + SPELL_PRIOR)))

    def log10(self, letters: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Of words given as bytes one after another with their sizes."""
        runs, ends = byte_runs(letters, size)
        slot = np.searchsorted(self.runs, runs)
        known = np.append(self.runs, -1)[slot] == runs
        each = np.where(known, np.append(self.log3, 0)[slot], self.back[runs >> 8] + self.log2[runs & 0xFFFF])
        return np.diff(np.append(0, np.cumsum(each))[ends], prepend=0)


def byte_runs(letters: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of three bytes of each word, marked at both ends, and where each word's runs end."""
    end = np.cumsum(size + 3)
    data = np.zeros(int(end[-1]) if len(end) else 2, dtype=np.int64)
    data[end - 1] = 255
    inside = np.ones(len(data), dtype=bool)
    for k in (end - 1, end - size - 2, end - size - 3):
        inside[k] = False
    if len(size):
        data[inside] = letters
    within = np.ones(len(data), dtype=bool)
    within[end - 1], within[end - 2] = False, False
    runs = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    return runs[within[:-2]], np.cumsum(size + 1)


def _count_spelling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte runs of distinct words, each word once."""
    for batch in batches:
        words = [x for x in batch.column("spelled").to_pylist() if x != _END_BYTES]
        runs, _ = byte_runs(np.frombuffer(b"".join(words), np.uint8), np.fromiter(map(len, words), np.int64, len(words)))
        run, n = np.unique(runs, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(run), pa.array(n)], ["run", "n"])


def _sequence(block: w.Block) -> tuple[np.ndarray, np.ndarray, w.Spans]:
    """Hashes of all tokens, where each text's tokens begin, and spans. Each text gets one more token for its end."""
    at = w.spans(block, w.NOT_SPACE)
    return np.insert(w.hashes(block.data, at.start, at.end), at.first[1:], END), at.first + np.arange(len(at.first)), at


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a block's texts, and where each text's begin."""
    found = [_sequence(x)[:2] for x in w.blocks(texts.combine_chunks())]
    return np.concatenate([h for h, _ in found]), np.append(0, np.cumsum(np.concatenate([np.diff(x) for _, x in found])))


def _planes(x: np.ndarray, size: int) -> bytes:
    """The ``size`` low bytes of whole numbers: all lowest bytes first, so that equal high ones compress well."""
    return x.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _numbers(planes: bytes, size: int) -> np.ndarray:
    out = np.zeros((len(planes) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(planes, np.uint8).reshape(size, -1).T
    return out.view("<u8").ravel()


def _joined(planes: pa.ChunkedArray, size: int) -> np.ndarray:
    """The numbers of several rows, one row after another, without a second copy of them all."""
    out = np.empty(pc.sum(pc.binary_length(planes)).as_py() // size, dtype=np.uint64)
    at = 0
    for row in planes:
        found = _numbers(row.as_py(), size)
        out[at:at + len(found)] = found
        at += len(found)
    return out


def _distinct(x: np.ndarray) -> np.ndarray:
    """The distinct numbers, in order. Sorting takes a fraction of the time of a hash table, as most runs occur once."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


def _places(names: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted number stands among ordered ones. Looked up in order, neighbours share the processor's cache."""
    order = np.argsort(wanted)
    out = np.empty(len(wanted), dtype=np.int64)
    out[order] = np.searchsorted(names, wanted[order])
    return out


@dataclass
class Model:
    """What every task needs to know of the corpus; the runs stay in their 2 ** ``bits`` parts."""

    total: int
    distinct: int
    spelling: Spelling
    bits: int

    def root(self, count: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """Log10 probabilities of words without context, from their counts and spelling."""
        if not self.total:
            return spelled
        new = np.log10(DISCOUNT * self.distinct / self.total) + spelled  # of a long word, too small but as a logarithm
        return np.where(count > 0, np.log10(np.maximum(count - DISCOUNT, DISCOUNT) / self.total + 10 ** new), new)

    def names(self, h: np.ndarray, width: int) -> np.ndarray:
        """Of each run of ``width`` words: its part, then the bytes that name it there."""
        return w.chain(h, width) >> np.uint64(64 - 8 * RUN_BYTES - self.bits)

    def runs(self, h: np.ndarray, first: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The names of all runs of two and three words in texts, and the flag of each run's first word."""
        inside = [(width, w.in_one_text(first, width, len(h))) for width in (2, 3)]
        return (np.concatenate([self.names(h, width)[x] for width, x in inside]),
                np.concatenate([flags[:len(x)][x] for _, x in inside]))


@dataclass
class Automaton:
    """The words and runs of a block, in order, with their counts in the corpus."""

    model: Model
    words: np.ndarray
    n_words: np.ndarray
    runs: np.ndarray
    n_runs: np.ndarray

    def traverse(self, h: np.ndarray, first: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """The log10 probability of every token, from those at the root.

        The state before a token depends on the two tokens before it alone, so all texts take
        their steps at once: first from the states of one word, then from those of two.
        """
        out = alone.copy()
        state = self.n_words[_places(self.words, h)]
        for width in (2, 3):
            at = np.flatnonzero(w.in_one_text(first, width, len(h)))
            follows = np.zeros(max(0, len(h) - width + 1))
            follows[at] = self.n_runs[_places(self.runs, self.model.names(h, width)[at])]
            prior, lower = PRIOR[width], out[at + width - 1]
            whole = state[at] + prior
            step = np.log10(prior / whole) + lower  # the failure arc
            arc = follows[at] > 0
            step[arc] = np.log10((follows[at][arc] + prior * 10 ** lower[arc]) / whole[arc])
            out[at + width - 1] = step
            state = follows
        return out


def _text_bytes(rows: DataFrame) -> int:
    return rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]


def _learn(texts: DataFrame, bits: int) -> Model:
    """The size of the corpus and the spelling of its words."""
    vocabulary = keep(texts.mapInArrow(_count_words, "spelled binary, n bigint").groupBy("spelled")
                      .agg(F.sum("n").alias("n")).where("n > 0"), "vocabulary")
    size = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    letters = (vocabulary.select("spelled").mapInArrow(_count_spelling, "run bigint, n bigint").groupBy("run")
               .agg(F.sum("n").alias("n")).toArrow())
    return Model(size.total, size.distinct, Spelling.fit(letters["run"].to_numpy(), letters["n"].to_numpy()), bits)


def _add_up(asked: pa.Table) -> pa.Table:
    """Answer all blocks that name words and runs of one part with their counts in the corpus."""
    out = {"block": asked["block"], "part": asked["part"]}
    for kind, size in (("words", WORD_BYTES), ("runs", RUN_BYTES)):
        ends = np.cumsum(pc.binary_length(asked[kind]).to_numpy() // size)
        _, which = np.unique(_joined(asked[kind], size), return_inverse=True)
        total = np.bincount(which, _joined(asked[f"n_{kind}"], COUNT_BYTES))[which] if len(which) else np.zeros(0)
        out[f"n_{kind}"] = pa.array([_planes(x, COUNT_BYTES) for x in np.split(total, ends[:-1])], pa.binary())
    return pa.table(out)


MEASURES = "n_tokens bigint, n_known bigint, base_score double, score double, train_tokens bigint"


def score(documents: DataFrame, learns: Column | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every row's text with a model of the rows for which ``learns`` is true (all by default).

    To score texts with a model of others, pass both in one table. Columns: the id, tokens (the
    text's end included), tokens met in learning, two log10 probabilities of the text, and the
    tokens learned from. ``base_score`` is that of counts alone with 0.1 added to each, ``score``
    the automaton's. A null text counts as empty: it has only its end. Repeated rows are scored,
    and learned from, each. With nothing to learn from, texts are scored by their letters.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
                            F.coalesce(F.lit(True) if learns is None else learns, F.lit(False)).alias("learns"))
    kind, size = rows.schema["id"].dataType.simpleString(), _text_bytes(rows)
    # Hashes of 64 bits name runs in up to 2 ** 24 parts.
    model = _learn(rows.where("learns").select("text"), min(24, (size // PART_BYTES).bit_length()))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = rows.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(size // BLOCK_BYTES + 1)))

    def ask(block: pa.Table) -> pa.Table:
        own = shared.value
        h, first = _tokens(block["text"])
        learned = np.repeat(block["learns"].to_numpy(), np.diff(first))
        parts = np.arange(1 << own.bits, dtype=np.uint64)
        out = {"block": pa.array(np.full(len(parts), block["block"][0].as_py())), "part": pa.array(parts.astype(np.int64))}
        for column, width in (("words", WORD_BYTES), ("runs", RUN_BYTES)):
            if column == "runs":
                h, learned = own.runs(h, first, learned)
            name, n = np.unique(h, return_counts=True)
            other, m = np.unique(h[~learned], return_counts=True)
            n[np.searchsorted(name, other)] -= m
            least = parts << np.uint64(64 - own.bits if column == "words" else 8 * RUN_BYTES) if own.bits else parts
            edges = np.searchsorted(name, least)[1:]
            out[column] = pa.array([_planes(x, width) for x in np.split(name, edges)], pa.binary())
            out[f"n_{column}"] = pa.array([_planes(x, COUNT_BYTES) for x in np.split(n, edges)], pa.binary())
        found = pa.table(out)
        return found.filter(pa.array([bool(a or b) for a, b in zip(*(found[x].to_pylist() for x in ("words", "runs")), strict=True)]))

    def measure(block: pa.Table, answers: pa.Table) -> pa.Table:
        own, answers = shared.value, answers.sort_by("part")
        h, first = _tokens(block["text"])
        counts = (_joined(answers[c], COUNT_BYTES).astype(float) for c in ("n_words", "n_runs"))
        automaton = Automaton(own, _distinct(h), next(counts), _distinct(own.runs(h, first, h)[0]), next(counts))
        out = []
        for piece in w.blocks(block["text"].combine_chunks()):
            h, first, at = _sequence(piece)
            distinct, place, which = np.unique(h, return_index=True, return_inverse=True)
            n = automaton.n_words[np.searchsorted(automaton.words, distinct)]
            # Where the piece's words stand; an end has no letters.
            begin = np.insert(at.start, at.first[1:], 0)[place]
            length = np.insert(at.end - at.start, at.first[1:], 0)[place]
            spelled = own.spelling.log10(w.gather(w.LOWER[piece.data], begin, length), length)
            base = np.log10((n + 0.1) / (own.total + 0.1 * (own.distinct + 1)))
            out.append(pa.table({
                "id": block["id"].slice(piece.lo, piece.hi - piece.lo), "n_tokens": np.diff(first),
                "n_known": np.add.reduceat((n > 0).astype(np.int64)[which], first[:-1]),
                "base_score": np.add.reduceat(base[which], first[:-1]),
                "score": np.add.reduceat(automaton.traverse(h, first, own.root(n, spelled)[which]), first[:-1]),
                "train_tokens": np.full(piece.hi - piece.lo, own.total)}))
        return pa.concat_tables(out)

    binary = ", ".join(f"{x} binary" for x in ("words", "n_words", "runs", "n_runs"))
    answers = (rows.groupBy("block").applyInArrow(ask, f"block bigint, part bigint, {binary}").groupBy("part")
               .applyInArrow(_add_up, "block bigint, part bigint, n_words binary, n_runs binary"))
    return (rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(measure, f"id {kind}, {MEASURES}")
            .withColumnRenamed("id", id_column))


def evaluate(documents: DataFrame) -> DataFrame:
    """Score every document with a model of those outside the held-out fold (one in ten)."""
    held_out = labelled.fold("doc_id", 10)
    return score(documents, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
