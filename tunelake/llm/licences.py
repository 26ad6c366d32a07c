"""Licence notices in texts, found with a generalised suffix automaton.

The automaton accepts every run of words of every known notice. A text streamed through it
gives matching statistics: at each word, the length of the longest run ending there that
some notice holds. Long matches that follow one another in the same notice are chained into
spans, each with the share of the notice that it covers.

Only runs of words that all occur in notices can match, so other words are skipped in bulk.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm import words as w
from tunelake.llm.licence_texts import EXACT, NOTICES, PHRASES


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the text's words: letters and digits, A-Z as a-z."""
    block = next(w.blocks(pa.array([text])))
    at = w.spans(block, w.ALPHANUMERIC)
    return w.hashes(block.data, at.start, at.end)


@dataclass
class State:
    length: int
    link: int
    arcs: dict[int, int] = field(default_factory=dict)
    #: Notice and the place after the last word, for one occurrence in each notice.
    places: dict[int, int] = field(default_factory=dict)


class SuffixAutomaton:
    """All runs of symbols of several sequences."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.states = [State(0, -1)]
        for number, sequence in enumerate(sequences):
            last = 0
            for place, symbol in enumerate(sequence, 1):
                last = self._extend(last, symbol)
                self.states[last].places.setdefault(number, place)
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            for number, place in state.places.items():
                self.states[state.link].places.setdefault(number, place)

    def _extend(self, last: int, symbol: int) -> int:
        states = self.states
        if (known := states[last].arcs.get(symbol)) is not None:
            return known if states[known].length == states[last].length + 1 else self._split(last, symbol, known)
        new = len(states)
        states.append(State(states[last].length + 1, 0))
        at = last
        while at >= 0 and symbol not in states[at].arcs:
            states[at].arcs[symbol] = new
            at = states[at].link
        if at >= 0:
            known = states[at].arcs[symbol]
            states[new].link = known if states[known].length == states[at].length + 1 else self._split(at, symbol, known)
        return new

    def _split(self, at: int, symbol: int, known: int) -> int:
        """Give the shorter runs of ``known`` a state of their own."""
        states, new = self.states, len(self.states)
        states.append(State(states[at].length + 1, states[known].link, dict(states[known].arcs)))
        states[known].link = new
        while at >= 0 and states[at].arcs.get(symbol) == known:
            states[at].arcs[symbol] = new
            at = states[at].link
        return new

    def matches(self, symbols: Sequence[int]) -> Iterator[tuple[int, int, dict[int, int]]]:
        """Matches that neither side can extend: end in ``symbols``, length, places in the sequences."""
        states, at, length = self.states, 0, 0
        for i, symbol in enumerate(symbols):
            target = states[at].arcs.get(symbol)
            if target is None:
                if length:
                    yield i, length, states[at].places
                while at and symbol not in states[at].arcs:
                    at = states[at].link
                length = states[at].length
                target = states[at].arcs.get(symbol)
                if target is None:
                    length = 0
                    continue
            at, length = target, length + 1
        if length:
            yield len(symbols), length, states[at].places


@dataclass
class Notices:
    labels: list[str]
    sizes: list[int]
    least: list[int]  # words of it that must be found in a row
    vocabulary: np.ndarray
    automaton: SuffixAutomaton
    phrases: list[tuple[np.ndarray, str]]


@functools.cache
def notices(known: tuple[tuple[str, str], ...], exact: tuple[tuple[str, str], ...],
            phrases: tuple[tuple[str, str], ...]) -> Notices:
    runs = [word_hashes(text) for _, text in known + exact]
    sizes = [len(x) for x in runs]
    least = [(n + 1) // 2 for n in sizes[:len(known)]] + sizes[len(known):]
    return Notices([label for label, _ in known + exact], sizes, least, np.unique(np.concatenate(runs)),
                   SuffixAutomaton([x.tolist() for x in runs]), [(word_hashes(p), label) for p, label in phrases])


def chain(found: list[tuple[int, int, dict[int, int]]], sizes: list[int], least: list[int], min_words: int,
          max_gap: int) -> list[tuple[int, int, int, float]]:
    """Spans (notice, first word, word after the last, share of the notice covered) in a text.

    A match joins the notice's open span if it goes on further down the notice and no more
    than ``max_gap`` words lie between. Matches shorter than ``min_words`` count only where
    they are the ``least`` of a notice: half of it, or all of one that must stand whole.
    """
    open_spans: dict[int, list[int]] = {}
    out = []

    def close(notice: int) -> None:
        start, end, _, words = open_spans.pop(notice)
        out.append((notice, start, end, min(1.0, words / sizes[notice])))

    for end, length, places in found:
        for notice, place in places.items():
            if length < least[notice] and (length < min_words or least[notice] == sizes[notice]):
                continue
            start, old = end - length, open_spans.get(notice)
            if old and start <= old[1] + max_gap and place > old[2]:
                new = min(length, end - old[1], place - old[2])
                open_spans[notice] = [old[0], end, place, old[3] + max(0, new)]
                continue
            if old:
                close(notice)
            open_spans[notice] = [start, end, place, length]
    for notice in list(open_spans):
        close(notice)
    return out


def scan(documents: DataFrame, known: Sequence[tuple[str, str]] = NOTICES, exact: Sequence[tuple[str, str]] = EXACT,
         phrases: dict[str, str] = PHRASES, min_words: int = 5, max_gap: int = 10, min_cover: float = 0.6, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """One row per document row with the licence notices and phrases of its whole text.

    Columns: the id; ``n_words``; ``n_base``, the places where one of ``phrases`` stands, and
    ``first_word`` and ``last_word``, the first and last of them (words from 0, null if none);
    ``base_labels`` of those phrases; ``labels``, which adds notices covered to ``min_cover``
    or more and ``exact`` wordings that stand whole (both sorted, joined by commas); ``score``, the largest share of a notice found,
    or at least 0.5 with a phrase; ``spans`` of words, each with its label and share.
    A null text counts as empty. Repeated rows give repeated results.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    known, exact, phrases = tuple(map(tuple, known)), tuple(map(tuple, exact)), tuple(phrases.items())
    span_type = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                    ("cover", pa.float64())]))

    def one_block(block: w.Block) -> list[pa.Array]:
        own = notices(known, exact, phrases)
        at = w.spans(block, w.ALPHANUMERIC)
        h = w.hashes(block.data, at.start, at.end)
        n = block.hi - block.lo
        count, first, last = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        text_of = at.text
        base: dict[int, set[str]] = {}
        slot = np.searchsorted(own.vocabulary, h)
        hit = np.append(own.vocabulary, np.uint64(0))[slot] == h
        for phrase, label in own.phrases:
            k = len(phrase)
            places = np.flatnonzero(hit[:max(0, len(h) - k + 1)])
            for j, word in enumerate(phrase):
                places = places[h[places + j] == word]
            places = places[text_of[places] == text_of[places + k - 1]]
            inside = text_of[places]
            np.add.at(count, inside, 1)
            np.minimum.at(first, inside, places - at.first[inside])
            np.maximum.at(last, inside, places - at.first[inside])
            for i in np.unique(inside).tolist():
                base.setdefault(i, set()).add(label)

        # Runs of words that all occur in notices, within one text.
        edge = np.zeros(len(h) + 1, dtype=bool)
        edge[at.first] = True
        start = np.flatnonzero(hit & (~np.append(False, hit[:-1]) | edge[:-1]))
        stop = np.flatnonzero(hit & (~np.append(hit[1:], False) | edge[1:])) + 1
        long = stop - start >= min(min_words, min(own.least))
        found: dict[int, list[tuple[int, int, dict[int, int]]]] = {}
        for a, b in zip(start[long].tolist(), stop[long].tolist(), strict=True):
            i = int(text_of[a])
            begin = a - int(at.first[i])
            found.setdefault(i, []).extend(
                (begin + end, length, places) for end, length, places in own.automaton.matches(h[a:b].tolist())
                if length >= min_words or any(length >= own.least[x] for x in places))
        spans: list[list[dict]] = [[] for _ in range(n)]
        score, more = np.zeros(n), {i: set(x) for i, x in base.items()}
        for i, parts in found.items():
            for notice, begin, end, cover in chain(parts, own.sizes, own.least, min_words, max_gap):
                if cover >= 0.5:
                    spans[i].append({"label": own.labels[notice], "start": begin, "end": end, "cover": cover})
                    score[i] = max(score[i], cover)
                if cover >= min_cover:
                    more.setdefault(i, set()).add(own.labels[notice])
        score[list(base)] = np.maximum(score[list(base)], 0.5)
        joined = [[",".join(sorted(x.get(i, ()))) for i in range(n)] for x in (base, more)]
        return [pa.array(np.diff(at.first)), pa.array(count), pa.array(first, mask=count == 0),
                pa.array(last, mask=count == 0), *map(pa.array, joined), pa.array(score), pa.array(spans, span_type)]

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in w.blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(block.lo, block.hi - block.lo), *one_block(block)], ["id", *names])

    out = rows.mapInArrow(run, f"id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                               "base_labels string, labels string, score double, "
                               "spans array<struct<label: string, start: bigint, end: bigint, cover: double>>")
    return out.withColumnRenamed("id", id_column)
