"""Near-duplicate documents: MinHash bands, odd sketches and a check of the full sets.

A document is the set of its distinct three-word windows. Documents with equal sets form a
class, and everything below works on one representative of each.

MinHash samples are cut into bands; classes that agree in a whole band share a bucket. All
samples are also folded into an odd sketch, a bitmap in which each sample flips one bit. Two
sketches differ in few bits only where the sets are much alike, and the number of those bits
estimates high similarities closely. In each bucket the sketches pick the likely links.

A bucket may hold thousands of near copies, so it doesn't yield all its pairs, only the
likeliest links that span it. These are confirmed on the full sets. Classes that likely links
join, confirmed or not, are a family. Where a family falls into several parts, its sets are
compared once more in blocks, and each block yields just the links that join parts, so no link
between documents of different parts is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelake.llm import words as w
from tunelake.llm.components import components
from tunelake.llm.shared import keep

#: 36 bands of 7 samples: a pair of similarity 0.85 shares none of them once in a million times.
BANDS, BAND_ROWS = 36, 7
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
#: Standard deviations of the sketch's estimate that a likely link may lie below the threshold.
TOLERANCE = 4.0
#: Members of a bucket or family compared with one another at once; larger ones are split in blocks.
BLOCK_MEMBERS = 1000

_random = np.random.default_rng(20240607)
_FACTORS = _random.integers(1, 1 << 31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, SAMPLES, dtype=np.uint64).astype(np.uint32)


def shingles(block: w.Block, width: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct windows as sorted 52-bit hashes, and where each text's begin.

    A text of fewer words has one window of all its words; one without words has none.
    """
    at = w.spans(block, w.NOT_SPACE)
    h, text = w.hashes(block.data, at.start, at.end), at.text
    inside = w.in_one_text(at.first, width, len(h))
    keys, owner = w.chain(h, width)[inside], text[:len(inside)][inside]
    size = np.diff(at.first)
    for short in range(1, width):
        own = np.flatnonzero(size == short)
        if len(own):
            all_words = np.stack([h[at.first[own] + k] for k in range(short)])
            keys = np.append(keys, [w.chain(x, short)[0] for x in all_words.T])
            owner = np.append(owner, own)
    both = np.unique((owner.astype(np.uint64) << np.uint64(52)) | (keys.astype(np.uint64) >> np.uint64(12)))
    return both & np.uint64((1 << 52) - 1), np.searchsorted(both >> np.uint64(52), np.arange(len(size) + 1))


def samples(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash samples, a row for each text; all texts must have windows."""
    x = w.mix(keys).astype(np.uint32)
    out = np.empty((len(first) - 1, SAMPLES), dtype=np.uint32)
    for k in range(SAMPLES):
        out[:, k] = np.minimum.reduceat(x * _FACTORS[k] + _SHIFTS[k], first[:-1])
    return out


def odd_sketch(sample: np.ndarray) -> np.ndarray:
    """The parity, for each bit of the sketch, of the samples that hash to it; 64 bits a column."""
    n = len(sample)
    bit = w.mix(sample.astype(np.uint64) * np.uint64(SAMPLES) + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    place = np.arange(n)[:, None] * SKETCH_BITS + bit.astype(np.int64)
    odd = (np.bincount(place.ravel(), minlength=n * SKETCH_BITS) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(n, SKETCH_BITS), axis=1).view(np.int64)


def most_different_bits(similarity: float) -> int:
    """Bits in which the sketches of two sets of at least this similarity differ, within tolerance."""
    changed = SAMPLES * (1 - similarity)
    flips = 2 * (changed + TOLERANCE * np.sqrt(changed * similarity + changed / 4))
    return int(np.ceil(SKETCH_BITS / 2 * (1 - np.exp(-2 * flips / SKETCH_BITS))))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in w.blocks(batch.column("text"), max_texts=4096):
            keys, first = shingles(block)
            size = np.diff(first)
            full = np.flatnonzero(size)
            group = np.zeros(len(size), dtype=np.uint64)
            bands: list = [None] * len(size)
            sketch: list = [None] * len(size)
            if len(full):
                part = np.append(first[:-1][full], len(keys))
                group[full] = w.mix(np.add.reduceat(w.mix(keys + np.uint64(1)), part[:-1]) + size[full].astype(np.uint64))
                sample = samples(keys, part)
                for i, own, odd in zip(full.tolist(), _band_keys(sample), odd_sketch(sample), strict=True):
                    bands[i], sketch[i] = own, odd
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").slice(block.lo, block.hi - block.lo), pa.array(size),
                 pa.array(group.view(np.int64), mask=size == 0), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(sketch, pa.list_(pa.int64()))], ["row", "n_shingles", "class", "bands", "sketch"])


def _band_keys(sample: np.ndarray) -> np.ndarray:
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sample), BANDS)).copy()
    for k in range(BAND_ROWS):
        out = w.mix(out * np.uint64(0x9E3779B97F4A7C15) + sample[:, k::BAND_ROWS])
    return out.view(np.int64)


def spanning_links(different: np.ndarray, most: int) -> list[tuple[int, int]]:
    """A forest of the likeliest links (fewest different bits) that joins all that likely links join."""
    n = len(different)
    left = np.ones(n, dtype=bool)
    out = []
    while left.any():
        at = int(np.argmax(left))
        left[at] = False
        best, source = different[at].copy(), np.full(n, at)
        while True:
            near = np.where(left, best, SKETCH_BITS + 1)
            at = int(np.argmin(near))
            if near[at] > most:
                break
            out.append((int(source[at]), at))
            left[at] = False
            closer = different[at] < best
            best[closer], source[closer] = different[at][closer], at
    return out


def _differences(sketch: np.ndarray) -> np.ndarray:
    """Different bits of every two sketches."""
    different = np.zeros((len(sketch), len(sketch)), dtype=np.uint16)
    for k in range(sketch.shape[1]):
        different += np.bitwise_count(sketch[:, k, None] ^ sketch[None, :, k])
    return different


def _sketches(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).view(np.uint64)


def _likely(most: int):
    """Find the likely links that span each bucket, whose rows come together."""
    def links(group: np.ndarray, vertex: np.ndarray, sketch: np.ndarray) -> Iterator[tuple[int, int]]:
        edges = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group))
        pairs = edges[:-1][np.diff(edges) == 2]
        pairs = pairs[np.bitwise_count(sketch[pairs] ^ sketch[pairs + 1]).sum(1) <= most]
        yield from zip(vertex[pairs].tolist(), vertex[pairs + 1].tolist(), strict=True)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if b - a > 2:
                yield from ((int(vertex[a + i]), int(vertex[a + j]))
                            for i, j in spanning_links(_differences(sketch[a:b]), most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None

        def found(rows: pa.Table) -> pa.RecordBatch:
            group, vertex = (rows.column(c).to_numpy() for c in ("bucket", "class"))
            pairs = {(min(x), max(x)) for x in links(group, vertex, _sketches(rows.column("sketch")))}
            a, b = zip(*pairs, strict=True) if pairs else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            group = rows.column("bucket").to_numpy()
            cut = int(np.searchsorted(group, group[-1])) if len(group) else 0  # the last bucket may go on
            if cut:
                yield found(rows.slice(0, cut))
            rest = rows.slice(cut)
        if rest is not None and rest.num_rows:
            yield found(rest)

    return run


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' windows and where each text's begin."""
    keys, size = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in w.blocks(texts, max_texts=4096):
        found, first = shingles(block)
        keys.append(found)
        size.append(np.diff(first))
    return np.concatenate(keys), np.append(0, np.cumsum(np.concatenate(size)))


def similar(keys: np.ndarray, first: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the sets number a[i] and b[i] are similar enough, for each i."""
    size, out = np.diff(first), np.zeros(len(a), dtype=bool)
    for lo in range(0, len(a), 1024):
        sides = []
        for x in (a[lo:lo + 1024], b[lo:lo + 1024]):
            pair = np.repeat(np.arange(len(x)), size[x]).astype(np.uint64)
            sides.append((pair << np.uint64(52)) | w.gather(keys, first[x], size[x]))
        both = (np.intersect1d(*sides, assume_unique=True) >> np.uint64(52)).astype(np.int64)
        common = np.bincount(both, minlength=len(x))
        union = size[a[lo:lo + 1024]] + size[b[lo:lo + 1024]] - common
        out[lo:lo + 1024] = 100 * common >= round(100 * threshold) * union
    return out


def _confirm(threshold: float):
    """Keep pairs whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 256):
                rows = batch.slice(lo, 256)
                n = len(rows)
                keys, first = _sets(pa.concat_arrays([rows.column("text_a"), rows.column("text_b")]))
                linked = similar(keys, first, np.arange(n), np.arange(n, 2 * n), threshold)
                yield rows.select(["a", "b"]).filter(pa.array(linked))

    return run


def _join_parts(most: int, threshold: float):
    """Links that join the parts of a family's block, the likeliest first, and none within a part."""
    def run(rows: pa.Table) -> pa.Table:
        vertex, part = rows["class"].to_numpy(), np.unique(rows["part"].to_numpy(), return_inverse=True)[1]
        different = _differences(_sketches(rows["sketch"]))
        i, j = np.nonzero(np.triu((different <= most) & (part[:, None] != part[None, :]), 1))
        order = np.argsort(different[i, j], kind="stable")
        i, j, found = i[order], j[order], []
        keys, first = _sets(rows["text"].combine_chunks()) if len(i) else (None, None)
        while len(i):
            linked = np.flatnonzero(similar(keys, first, i[:4096], j[:4096], threshold))
            for x, y in zip(i[linked].tolist(), j[linked].tolist(), strict=True):
                if part[x] != part[y]:
                    found.append((int(vertex[x]), int(vertex[y])))
                    part[part == part[y]] = part[x]
            i, j = i[4096:], j[4096:]
            apart = part[i] != part[j]
            i, j = i[apart], j[apart]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _dealt(rows: DataFrame) -> DataFrame:
    """Members of groups of ``count`` rows, once for each two blocks of their group that include their own.

    A small group has one block. ``low`` and ``high`` number the two blocks.
    """
    blocks = F.ceil(F.col("count") / BLOCK_MEMBERS).cast("long")
    return (rows.withColumn("own", F.pmod(F.xxhash64("class", F.lit(0)), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("count", "own", "other"))


def link(documents: DataFrame, threshold: float = 0.85, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document row: ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the intersection of their sets has at least ``threshold`` of the
    size of the union. ``component_id`` is the smallest id that links lead to, the row's own
    included; ``kept`` marks the rows that have it. Texts that are null or without words are
    linked with nothing. Repeated rows are copies of one another. A null id is passed over
    where the component has another.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = documents.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("digest")).alias("row"),
                            text.alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    signed = keep(rows.mapInArrow(_sign, f"row {kind}, n_shingles bigint, class bigint, bands array<bigint>, "
                                         "sketch array<bigint>"), "signatures")
    classes = keep(signed.where(F.col("class").isNotNull()).groupBy("class").agg(
        F.min("row.id").alias("id"), F.min("row").alias("row"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch")), "classes")

    banded = classes.select("class", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").count().where("count > 1")
    members = (_dealt(banded.join(shared, "band")).select(F.xxhash64("band", "low", "high").alias("bucket"), "class")
               .join(classes.select("class", "sketch"), "class"))
    most = most_different_bits(threshold)
    likely = keep(members.select("bucket", "class", "sketch").repartition("bucket").sortWithinPartitions("bucket")
                  .mapInArrow(_likely(most), "a bigint, b bigint").distinct(), "pairs")

    wanted = likely.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes.select("class", "row"), "class")
    texts = keep(rows.join(wanted, rows.row.eqNullSafe(wanted.row)).select("class", "text").dropDuplicates(["class"]), "texts")
    confirmed = keep(likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                     .mapInArrow(_confirm(threshold), "a bigint, b bigint"), "links")
    found = components(confirmed)

    families = components(likely)
    families = families.union(families.select("b", "b").distinct()).toDF("class", "family")
    parted = families.join(found.toDF("class", "part"), "class", "left").withColumn("part", F.coalesce("part", "class"))
    # Of two members, the only pair has been tried.
    split = (parted.groupBy("family").agg(F.count("*").alias("count"), F.min("part").alias("p"), F.max("part").alias("q"))
             .where("count > 2 AND p <> q").select("family", "count"))
    across = keep(_dealt(parted.join(split, "family")).join(classes.select("class", "sketch"), "class")
                  .join(texts, "class").groupBy("family", "low", "high")
                  .applyInArrow(_join_parts(most, threshold), "a bigint, b bigint"), "links")
    found = components(found.union(across))

    joined = classes.select("class", "id").join(found.toDF("class", "part"), "class", "left").select(
        "class", "id", F.coalesce("part", "class").alias("part"))
    least = joined.groupBy("part").agg(F.min("id").alias("component_id"))
    answer = joined.join(least, "part").select("class", "component_id")
    identity = F.coalesce("component_id", "row.id")
    return (signed.select("row", "n_shingles", "class").join(answer, "class", "left")
            .select(F.col("row.id").alias(id_column), "n_shingles", identity.alias("component_id"),
                    F.col("row.id").eqNullSafe(identity).alias("kept")))
