"""Quality rules for documents: repetition inside a text and lines shared across a host.

Each text is measured once (words, symbols, repeated lines and word windows) and its lines
are hashed after normalising them: lower case, white space collapsed. A line found in too
many distinct documents of its host is boilerplate. Boilerplate lines are removed, and a
document that loses most of its words with them is rejected.

Copies of one page don't make its lines boilerplate. Of the documents that hold a widely
shared line, near copies are linked, and each group of them counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelake.llm import near_dups
from tunelake.llm import words as w
from tunelake.llm.shared import keep, restore, squeeze

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NOT_NEWLINE = np.ones(256, dtype=bool)
_NOT_NEWLINE[10] = False
_START_OF_CHARACTER = (w.IDENTITY & 0xC0) != 0x80

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``flags`` over each text's spans or bytes."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def _repeated(text: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each (text, hash) pair: whether it occurs again anywhere, and whether it did before."""
    order = np.lexsort((np.arange(len(h)), h, text)) if len(h) else np.zeros(0, np.int64)
    same = (text[order][1:] == text[order][:-1]) & (h[order][1:] == h[order][:-1])
    again, before = np.zeros(len(h), bool), np.zeros(len(h), bool)
    before[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, before


def _measure_block(block: w.Block) -> dict[str, np.ndarray | pa.Array]:
    n = block.hi - block.lo
    at = w.spans(block, w.NOT_SPACE)
    exact = w.hashes(block.data, at.start, at.end, w.IDENTITY)
    total = len(exact)
    characters = np.concatenate([[0], np.cumsum(_START_OF_CHARACTER[block.data], dtype=np.int64)])

    window = w.chain(exact, 3)
    inside = w.in_one_text(at.first, 3, total)
    covered = np.zeros(total, dtype=bool)
    places = np.flatnonzero(inside)
    again, _ = _repeated(at.text[places], window[places])
    for k in range(3):
        covered[places[again] + k] = True

    lines = w.spans(block, _NOT_NEWLINE)
    start = np.searchsorted(at.start, lines.start)
    stop = np.searchsorted(at.start, lines.end)
    full = np.flatnonzero(stop > start)  # lines that hold a word
    line_text = lines.text[full]
    _, before = _repeated(line_text, w.hashes(block.data, lines.start, lines.end, w.IDENTITY)[full])

    # Normalised lines: a hash of the sequence of lower-cased words.
    lower = w.hashes(block.data, at.start, at.end)
    start, stop = start[full], stop[full]
    steps = w._power(w._BASE, total + 1)
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lower * steps[:total], dtype=np.uint64)])
    line_hash = w.mix((running[stop] - running[start]) * w._power(w._INVERSE, total + 1)[start])
    line_first = np.searchsorted(line_text, np.arange(n + 1))
    letters = np.append(0, np.cumsum(at.end - at.start))

    lists = pa.ListArray.from_arrays(
        pa.array(line_first, pa.int32()),
        pa.StructArray.from_arrays([pa.array(line_hash.view(np.int64)), pa.array(stop - start, pa.int64()),
                                    pa.array(letters[stop] - letters[start], pa.int64())], ["line", "words", "size"]))
    return {
        "n_words": np.diff(at.first),
        "word_chars": _per_text(characters[at.end] - characters[at.start], at.first),
        "n_symbols": _per_text(_SYMBOL[block.data], block.offsets),
        "n_dup_lines": _per_text(before, line_first),
        "n_repeat_words": _per_text(covered, at.first),
        "lines": lists,
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in w.blocks(batch.column("text")):
            rows = batch.slice(block.lo, block.hi - block.lo)
            found = _measure_block(block)
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), rows.column("host"), *(pa.array(v) if isinstance(v, np.ndarray) else v
                                                            for v in found.values())],
                ["row", "host", *found])


def _content_key(host: str, text: str) -> Column:
    """Equal for rows with the same host and text, whose verdicts are the same."""
    return F.concat_ws("-", F.hex(F.xxhash64(F.lit(1), host, text)), F.hex(F.xxhash64(F.lit(2), host, text)))


def _host(host_column: str) -> Column:
    return F.coalesce(F.col(host_column).cast("string"), F.lit(""))


def judge(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source",
          min_words: int = 50, max_repeat_percent: int = 50, min_line_documents: int = 20,
          min_line_bytes: int = 16, min_remaining: float = 0.5) -> DataFrame:
    """One row per document row: its measures, the verdict and the lines to remove.

    A text of fewer than ``min_words`` words, or with more than ``max_repeat_percent`` in a
    hundred words inside repeated three-word windows, fails the base rules. A line is
    boilerplate in a host when more than ``min_line_documents`` distinct documents of the host
    hold it, however many the host has; near copies count as one. Lines of fewer than ``min_line_bytes`` bytes without
    white space are never boilerplate: short ones recur by chance. A document is also rejected
    when fewer than ``min_remaining`` of its words remain without those lines.

    Columns: the id, ``key`` (equal for rows of equal host and text), the measures,
    ``removed`` (hashes of the boilerplate lines, null if none), ``base_failed``, ``kept``.
    A null text counts as empty and fails; a null host is a host of its own. Repeated rows
    get the same verdict each. Only the named columns are read, so others may have any name.
    """
    rows = documents.select(
        F.struct(F.monotonically_increasing_id().alias("nr"), F.col(id_column).alias("id"),
                 _content_key(_host(host_column), F.col(text_column)).alias("key")).alias("row"),
        _host(host_column).alias("host"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    measured = keep(rows.mapInArrow(
        _measure, f"row {kind}, host string, " + ", ".join(f"{m} bigint" for m in MEASURES)
        + ", lines array<struct<line: bigint, words: bigint, size: bigint>>"), "line_rules")

    page = F.xxhash64("row.key").alias("page")
    # A line counts in its host alone, so one hash names both; short lines never matter.
    lines = (measured.select("row.nr", page, "host", F.inline("lines")).where(F.col("size") >= min_line_bytes)
             .select("nr", "page", "line", "words", F.xxhash64("host", "line").alias("place")))
    held = lines.select("place", "page").distinct()
    shared = held.groupBy("place").count().where(F.col("count") > min_line_documents).select("place")
    holders = keep(held.join(shared, "place"), "holders")
    pages = keep(restore(squeeze(rows.select(page, "text")).join(holders.select("page").distinct(), "page", "left_semi")
                         .dropDuplicates(["page"])), "pages")
    groups = near_dups.link(pages, id_column="page").select("page", "component_id")
    boilerplate = (holders.join(groups, "page").select("place", "component_id").distinct()
                   .groupBy("place").count().where(F.col("count") > min_line_documents).select("place"))
    removed = (lines.join(boilerplate, "place").groupBy("nr")
               .agg(F.sum("words").alias("lost"), F.collect_set("line").alias("removed")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return (measured.select("row.*", *MEASURES).join(removed, "nr", "left")
            .select(F.col("id").alias(id_column), "key", *MEASURES, "removed", failed.alias("base_failed"),
                    (~failed & (left >= min_remaining * F.col("n_words"))).alias("kept")))


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the lines whose normalised hash is in the row's list ``removed``."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for i, gone in enumerate(batch.column("removed").to_pylist()):
            if gone:
                lines = texts[i].split("\n")
                found = [_measure_block(b)["lines"].to_pylist() for b in w.blocks(pa.array(lines, pa.string()))]
                hashed = [x[0]["line"] if x else None for part in found for x in part]
                texts[i] = "\n".join(x for x, h in zip(lines, hashed, strict=True) if h not in gone)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["removed"])


def clean(documents: DataFrame, text_column: str = "text", host_column: str = "source", **rules) -> DataFrame:
    """The documents that :func:`judge` keeps, without their boilerplate lines.

    All columns stay as they are but for the text.
    """
    verdicts = judge(documents, text_column=text_column, host_column=host_column, **rules)
    changes = verdicts.where(~F.col("kept") | F.col("removed").isNotNull()).groupBy("key").agg(
        F.first("kept").alias("kept"), F.first("removed").alias("removed"))
    own = F.struct(*documents.columns).alias("own")
    left = (documents.select(own, F.col(text_column).cast("string").alias("text"),
                             _content_key(_host(host_column), F.col(text_column)).alias("key"))
            .join(changes, "key", "left").where(F.coalesce("kept", F.lit(True))).select("own", "text", "removed"))
    kind = left.schema["own"].dataType.simpleString()
    out = left.mapInArrow(_strip, f"own {kind}, text string")
    return out.select(*(F.col("text").alias(c) if c == text_column else F.col("own")[c].alias(c)
                        for c in documents.columns))
