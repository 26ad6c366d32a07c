"""Toxicity scores that see through disguised spelling.

A writer may disguise a word: digits and symbols for letters ("1d10t"), repeated letters,
spaces or dots between letters. Such a token is read as the output of a noisy channel. Each of
its characters stands for one of a few letters or for nothing, which gives a lattice; the
Viterbi path through it under a character language model is the restored word. In a row of
single letters, a word may also end after each of them, so the path splits it into words. Restored
texts are then scored by words whose share in toxic texts is well above that in others.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm import labelled
from tunelake.llm import words as w

#: Letters that a digit or symbol may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
#: Cost, in nats, of reading a look-alike as a letter, and of skipping a repeated letter, a
#: separator or a look-alike.
SUBSTITUTED, REPEATED, SKIPPED, IGNORED = 1.0, 0.7, 0.7, 12.0
#: Longest token, in bytes, that is read as one word. Longer ones are links, lists and the like, or one
#: letter many times: they are read in the parts between their separators.
LONG = 40
#: Distinct words that a task gathers before it counts their letters.
GATHERED = 200_000

_RUN = re.compile(r"(.)\1{2,}")
_SEPARATORS = re.compile(rf"[^\w{re.escape(''.join(LOOKALIKES))}]+|_+")

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SIGN = np.zeros(256, dtype=bool)
_SIGN[list(b"0123456789@$")] = True  # other signs are punctuation at the edge of a token


@dataclass
class Spelling:
    """A character trigram model of words, each level smoothed by the one below."""

    counts: dict[str, int] = field(default_factory=dict)

    @functools.cached_property
    def letters(self) -> int:
        return sum(len(k) == 1 for k in self.counts) + 1

    @functools.lru_cache(maxsize=200_000)
    def cost(self, context: str, letter: str) -> float:
        """Minus the log probability of a letter after up to two others; "^" begins and "$" ends a word."""
        total = self.counts.get("", 0)
        p = (self.counts.get(letter, 0) + 0.5) / (total + 0.5 * self.letters)
        for k in range(1, len(context) + 1):
            tail = context[-k:]
            p = (self.counts.get(tail + letter, 0) + 5 * p) / (self.counts.get(tail + "*", 0) + 5)
        return -math.log(p)

    __hash__ = object.__hash__


def spell_counts(words: Counter[str]) -> Counter[str]:
    """Counts of letters after their contexts; a context's total stands under context + "*"."""
    out: Counter[str] = Counter()
    for word, n in words.items():
        marked = "^" + word + "$"
        for i in range(1, len(marked)):
            out[""] += n
            out[marked[i]] += n
            for k in (1, 2):
                if i >= k:
                    out[marked[i - k:i + 1]] += n
                    out[marked[i - k:i] + "*"] += n
    return out


def restore(token: str, spelling: Spelling, spaced: bool = False) -> str:
    """The most likely word behind a lower-case token, or words behind a row of ``spaced`` letters."""
    # By the last two letters: the cost, and the letters read as nested pairs, the last one outside.
    paths: dict[str, tuple[float, tuple]] = {"^": (0.0, ())}
    last = ""
    for i, c in enumerate(token):
        readings = [(c, 0.0)] if c.isalpha() else [(x, SUBSTITUTED) for x in LOOKALIKES.get(c, "")]
        # One word may end with the letter that begins the next, so there only three in a row are a repetition.
        repeated = c == last and (not spaced or c * 3 in token[max(i - 2, 0):i + 2])
        skip = REPEATED if repeated else None if c.isalpha() else IGNORED if readings else SKIPPED
        new: dict[str, tuple[float, tuple]] = {}
        for context, (cost, word) in paths.items():
            if skip is not None and (context not in new or cost + skip < new[context][0]):
                new[context] = (cost + skip, word)
            for letter, extra in readings:
                total = cost + extra + spelling.cost(context, letter)
                key = (context + letter)[-2:]
                if key not in new or total < new[key][0]:
                    new[key] = (total, (word, letter))
        if spaced:
            ended = [(cost + spelling.cost(context, "$"), context) for context, (cost, _) in new.items() if context != "^"]
            if ended and min(ended)[0] < new.get("^", (math.inf,))[0]:
                cost, context = min(ended)
                new["^"] = (cost, (new[context][1], " "))
        paths, last = new, c
    if spaced and "^" in paths:
        word = paths["^"][1]
    else:
        word = min((cost + spelling.cost(context, "$"), context, word) for context, (cost, word) in paths.items())[2]
    letters = []
    while word:
        word, letter = word
        letters.append(letter)
    return "".join(reversed(letters)).strip()


@dataclass
class Tokens:
    """Tokens of a block: hashes of plain words, and the disguised ones and rows of single letters as text."""

    text: np.ndarray
    plain: np.ndarray
    disguised: list[tuple[int, str]]
    spaced: list[tuple[int, str]]


def _parts(token: str) -> list[str]:
    if len(token) > LONG:
        token = _RUN.sub(r"\1\1", token)
    return [token] if len(token) <= LONG else [x for x in _SEPARATORS.split(token) if len(x) > 1]


def tokens(block: w.Block) -> Tokens:
    """Plain words lose the punctuation around them; runs of three or more equal signs are decoration."""
    data = w.LOWER[block.data]
    at = w.spans(block, w.NOT_SPACE)
    n = len(data)
    if not len(at.start):
        return Tokens(np.zeros(0, np.int64), np.zeros(0, np.uint64), [], [])
    equal = np.append(data[1:] == data[:-1], False)
    three = np.append(equal[:-1] & equal[1:], False)
    run = three.copy()
    run[1:] |= three[:-1]
    run[2:] |= three[:-2]
    core = _LETTER[data] | (_SIGN[data] & ~run)
    places = np.flatnonzero(core)
    lo, hi = np.searchsorted(places, at.start), np.searchsorted(places, at.end)
    full = hi > lo
    start, end = places[lo[full]], places[hi[full] - 1] + 1
    text = at.text[full]
    letters = np.append(0, np.cumsum(_LETTER[data]))
    count = letters[end] - letters[start]
    size = end - start
    repeats = np.append(0, np.cumsum(three & _LETTER[data] & (data < 128)))
    odd = (count > 0) & ((count < size) | (repeats[np.maximum(end - 2, start)] > repeats[start]))
    raw = data.tobytes()
    disguised = [(int(text[i]), part) for i in np.flatnonzero(odd)
                 for part in _parts(raw[start[i]:end[i]].decode("utf-8", "ignore"))]
    # Three or more single letters in a row may be words, spaced out.
    lone = (size == 1) & (data[start] < 128) & ((at.end - at.start)[full] <= 3)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], lone, [False]]).astype(np.int8)))
    spaced = []
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if b - a >= 3:
            cuts = [a, *(np.flatnonzero(np.diff(text[a:b])) + a + 1).tolist(), b]
            spaced += [(int(text[i]), data[start[i:j]].tobytes().decode()) for i, j in zip(cuts, cuts[1:], strict=False)
                       if j - i >= 3]
    return Tokens(text, w.hashes(data, start, end), disguised, spaced)


def _word_hashes(found: list[str]) -> np.ndarray:
    """Hashes equal to those of the same words in a text."""
    data = np.frombuffer("".join(found).encode(), dtype=np.uint8)
    size = np.fromiter((len(x.encode()) for x in found), np.int64, len(found))
    end = np.cumsum(size)
    return w.hashes(data, end - size, end)


class Restorer:
    """Restores tokens, remembering those met lately."""

    def __init__(self, spelling: Spelling):
        self.spelling = spelling
        self.word = functools.lru_cache(maxsize=200_000)(lambda token: restore(token, spelling))

    def pairs(self, found: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """The distinct (text, word hash) pairs of a block after restoration."""
        text, h = found.text, found.plain
        restored = [(i, self.word(x)) for i, x in found.disguised]
        restored += [(i, word) for i, x in found.spaced for word in restore(x, self.spelling, spaced=True).split()]
        if restored:
            owner, word = zip(*restored, strict=True)
            text = np.append(text, owner)
            h = np.append(h, _word_hashes(list(word)))
        order = np.lexsort((h, text))
        text, h = text[order], h[order]
        new = np.append(True, (text[1:] != text[:-1]) | (h[1:] != h[:-1]))[:len(h)]
        return text[new], h[new]


@dataclass
class Model:
    spelling: Spelling
    words: np.ndarray
    weights: np.ndarray
    prior: float


def _spelling(rows: DataFrame) -> Spelling:
    def count(found: Counter[str]) -> pa.RecordBatch:
        words: Counter[str] = Counter()
        for word, n in found.items():
            if (bare := _bare(word)).isalpha():
                words[bare] += n
        total = spell_counts(words)
        return pa.RecordBatch.from_pydict({"gram": pa.array(list(total), pa.string()),
                                           "n": pa.array(list(total.values()), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update((text.as_py() or "").split())
                if len(found) > GATHERED:
                    yield count(found)
                    found.clear()
        yield count(found)

    found = rows.mapInArrow(run, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    return Spelling({r.gram: r.n for r in found})


def _bare(word: str) -> str:
    return word.strip(".,;:!?\"'()").lower()


def learn(rows: DataFrame, min_share: float = 0.005, min_odds: float = 2.2) -> Model:
    """Learn spelling and telling words from all ``text`` and ``label`` rows.

    A telling word stands in at least ``min_share`` of the toxic texts, which bounds the number
    of such words. Its weight is the lower end of its log odds, by two standard errors, and is
    above ``min_odds``: a word seen in few texts counts for less.
    """
    spelling = _spelling(rows)
    shared = rows.sparkSession.sparkContext.broadcast(spelling)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(shared.value)
        for batch in batches:
            label = batch.column("label").to_numpy(zero_copy_only=False)
            for block in w.blocks(batch.column("text")):
                text, h = restorer.pairs(tokens(block))
                words, which = np.unique(h, return_inverse=True)
                toxic = np.bincount(which, label[block.lo:block.hi][text], len(words)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "word": words.view(np.int64), "toxic": toxic, "clean": np.bincount(which, minlength=len(words)) - toxic})

    size = rows.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("toxic"), F.count("label").alias("all")).first()
    toxic, clean = size.toxic, size["all"] - size.toxic
    prior = math.log((toxic + 0.5) / (clean + 0.5))
    odds = (F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1)))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    found = (rows.mapInArrow(run, "word bigint, toxic bigint, clean bigint").groupBy("word")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where(F.col("toxic") >= max(1.0, min_share * toxic))
             .select("word", (odds - 2 * error).alias("odds")).where(F.col("odds") > min_odds).collect())
    order = np.argsort(np.array([r.word for r in found], dtype=np.int64).view(np.uint64))
    return Model(spelling, np.array([r.word for r in found], dtype=np.int64).view(np.uint64)[order],
                 np.array([r.odds for r in found], dtype=float)[order], prior)


def score(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``score``, the probability that the text is toxic, of every row.

    A null text counts as empty and gets the score of a text without telling words.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        restorer = Restorer(own.spelling)
        for batch in batches:
            for block in w.blocks(batch.column("text")):
                text, h = restorer.pairs(tokens(block))
                slot = np.searchsorted(own.words, h)
                hit = np.append(own.words, np.uint64(0))[slot] == h
                total = own.prior + np.bincount(text[hit], own.weights[slot[hit]], block.hi - block.lo)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(block.lo, block.hi - block.lo),
                                                  pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["id", "score"])

    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column)


def classify(documents: DataFrame, labels: DataFrame, label: str = "toxic", threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    Learns from every labelled document outside the held-out fold.
    """
    model = learn(labelled.every(documents, labels, label))
    return score(documents, model).select(
        "doc_id", labelled.fold("doc_id", 5).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
