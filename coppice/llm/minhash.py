"""Near duplicates by weighted Jaccard similarity of word shingles, found with BagMinHash.

Every shingle drives Poisson processes over weight and time; a document sees the points below
its shingle's count, and each register keeps its earliest point. Two documents keep the same
point with a probability equal to their weighted Jaccard similarity. Weights are split into
doubling ranges, each with one process, so a shingle's cost grows with the logarithm of its
count; processes stop once no register can change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from coppice.llm.graph import components, join_groups
from coppice.llm.text import Slice, mix, slices, window_hashes
from coppice.session import cut_lineage

SHINGLE = 5
BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
#: Texts of a bucket that are compared with each other in one piece.
PART = 2048
_NEXT = np.uint64(0x9E3779B97F4A7C15)


def shingles(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of every distinct shingle; a text of fewer words is one shingle."""
    words = part.hashes()
    at = part.window_starts(SHINGLE)
    row, keys = np.searchsorted(part.first, at, "right") - 1, window_hashes(words, at, SHINGLE)
    short = np.flatnonzero((part.counts > 0) & (part.counts < SHINGLE))
    if len(short):
        whole = [window_hashes(words[part.first[r]:part.first[r + 1]], np.zeros(1, np.int64), int(part.counts[r]))
                 for r in short]
        row, keys = np.append(row, short), np.append(keys, np.concatenate(whole))
    order = np.lexsort((keys, row))
    row, keys = row[order], keys[order]
    new = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]))[:len(keys)])
    return row[new], keys[new], np.diff(np.append(new, len(keys)))


def signatures(row: np.ndarray, keys: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """The point that each register of each of ``n`` texts keeps; 0 for texts without shingles."""
    levels = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1
    at = np.repeat(np.arange(len(keys)), levels)
    level = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)
    width = np.maximum(low, 1)
    row, weight = row[at], counts[at]
    point = mix(keys[at] + level.astype(np.uint64) * _NEXT)
    wait = lambda p, w: -np.log(((p >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / w
    time = wait(point, width)
    total = np.bincount(row, weight * (level == 0), n)
    horizon = REGISTERS * (np.log(REGISTERS) + 4) / np.maximum(total, 1)
    kept, earliest = np.zeros(n * REGISTERS, np.uint64), np.full(n * REGISTERS, np.inf)
    live = np.arange(len(at))
    while len(live):
        now = live[time[live] <= horizon[row[live]]]
        while len(now):
            p, t = point[now], time[now]
            draw = mix(p ^ np.uint64(0x5851F42D4C957F2D))
            seen = low[now] + ((draw >> np.uint64(20)) % width[now].astype(np.uint64)).astype(np.int64) < weight[now]
            place = row[now] * REGISTERS + (draw & np.uint64(0xFFFFF)).astype(np.int64) * REGISTERS // (1 << 20)
            better = np.flatnonzero(seen & (t < earliest[place]))
            better = better[np.argsort(-t[better])]  # of several, the earliest is written last
            earliest[place[better]], kept[place[better]] = t[better], p[better]
            point[now] = p = mix(p + _NEXT)
            time[now] = t = t + wait(p, width[now])
            now = now[t <= horizon[row[now]]]
        open_ = np.isinf(earliest.reshape(n, -1)).any(axis=1) & (total > 0)
        horizon[open_] *= 2
        live = live[open_[row[live]]]
    return kept.reshape(n, REGISTERS)


def band_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, bands, sketch): one hash for each band of registers, and a byte of every register.

    Texts without words have no row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1), 1 << 20):
                some = part.counts > 0
                kept = signatures(*shingles(part), len(part.rows))[some]
                bands = np.zeros((len(kept), BANDS), np.uint64)
                for k in range(ROWS):
                    bands = mix(bands * _NEXT + kept[:, k::ROWS])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                offsets = pa.array(np.arange(len(kept) + 1, dtype=np.int32) * BANDS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.rows.start, len(part.rows)).filter(pa.array(some)),
                     pa.ListArray.from_arrays(offsets, pa.array(bands.ravel())),
                     pa.array([x.tobytes() for x in kept.astype(np.uint8)], pa.binary())],
                    ["id", "bands", "sketch"])

    return docs.select(id_col, text_col).mapInArrow(run, "id long, bands array<long>, sketch binary")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(id, shingles): sorted 64-bit numbers, the n-th copy of a shingle being its own number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                row, keys, counts = shingles(part)
                at = np.repeat(np.arange(len(keys)), counts)
                nth = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
                row, keys = row[at], mix(keys[at] + nth.astype(np.uint64))
                keys = keys[np.lexsort((keys, row))]
                edges = np.searchsorted(row, np.arange(len(part.rows) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.rows.start, len(part.rows)),
                     pa.array([keys[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())],
                    ["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles binary")


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two shingle sets."""
    both = np.frombuffer(a + b, "<u8").copy()
    both.sort()
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared / max(len(both) - shared, 1)


def similar_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs (a, b) whose weighted Jaccard similarity reaches the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = pa.array([similarity(x, y) >= threshold for x, y in zip(
                batch.column(2).to_pylist(), batch.column(3).to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(keep) for k in (0, 1)], ["a", "b"])

    of = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))
    return (pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "of_a", "of_b")
            .mapInArrow(run, "a long, b long"))


def links_between(placed: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between texts of one band bucket that carry different labels.

    ``placed`` holds the texts by group (band, i, j), with ``visits`` set for those that are to be
    compared with all others of the group. Every pair is considered once, in the first band it
    shares, unless its labels have been joined by then or its registers agree too rarely for
    the threshold (by 4.5 standard deviations).
    """
    sure = threshold - 4.5 * (threshold * (1 - threshold) / REGISTERS) ** 0.5

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, labels, visits, stray = (table.column(c).to_numpy() for c in ("id", "label", "visits", "stray"))
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
        bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        nth = int(np.flatnonzero(bands[0] == table.column("band")[0].as_py())[0])
        sets, labels, links, home = table.column("shingles"), labels.copy(), [], np.flatnonzero(~visits)
        for x in np.flatnonzero(visits):
            others = home[(labels[home] != labels[x]) & (~stray[home] | (ids[home] > ids[x]))]
            others = others[(bands[others, :nth] != bands[x, :nth]).all(axis=1)]
            near = (sketch[others] == sketch[x]).mean(axis=1)
            for y in others[np.argsort(-near, kind="stable")][:np.count_nonzero(near >= sure)]:
                if labels[y] != labels[x] and similarity(sets[x].as_py(), sets[y].as_py()) >= threshold:
                    links.append((ids[x], ids[y]))
                    labels[labels == labels[y]] = labels[x]
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return placed.groupBy("band", "i", "j").applyInArrow(run, "a long, b long")


def place(mixed: DataFrame) -> DataFrame:
    """Where the texts (band, id, label) of buckets with several labels are compared.

    Texts of a bucket's most frequent label need no comparison with each other. They stay in one
    of the bucket's parts, and only the other, stray texts visit all parts; both kinds of parts are
    bounded, so no group grows with its bucket.
    """
    labels = mixed.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"))
    buckets = (labels.groupBy("band").agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("main"))
               .filter("n > main.n").select("band", F.col("main.label").alias("main"),
                                            F.ceil(F.col("n") / PART).cast("int").alias("homes"),
                                            F.ceil((F.col("n") - F.col("main.n")) / PART).cast("int").alias("tours")))
    rows = mixed.join(buckets, "band").withColumn("stray", F.col("label") != F.col("main"))
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    home = rows.select("band", "id", "label", "stray", F.lit(False).alias("visits"), every("tours").alias("i"), part("homes").alias("j"))
    return home.union(rows.filter("stray").select(
        "band", "id", "label", "stray", F.lit(True).alias("visits"), part("tours").alias("i"), every("homes").alias("j")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = 0.8) -> DataFrame:
    """Each document's id, ``class_id`` and ``kept``.

    Texts are linked if the weighted Jaccard similarity of their five-word shingles reaches the
    threshold; a class is everything that links connect, named by its smallest id, which is the
    one to keep. Equal texts are one class from the start. Texts of fewer than five words are
    compared as a whole; null and empty texts equal only each other. Ids are whole numbers; rows
    without one are left out, and rows that repeat one share its class.

    Candidates share one of 32 bands of 5 registers, which a pair at the threshold fails to do
    once in 300,000 times. Every bucket first compares its texts with one of them, in time
    linear in its size. Only buckets that then still hold several classes look for links between
    those, so a large group of copies is never expanded into pairs. They do so for one band first:
    what it links is one class in the other bands.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
                        ).filter("id is not null")
    hashed = given.select("id", F.md5("text").alias("hash"))
    firsts = hashed.groupBy("hash").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    members = cut_lineage(join_groups(hashed, firsts, "hash").select("id", "first"))
    signed = cut_lineage(band_keys(given, "id", "text").join(
        members.filter("id = first").select("id").distinct(), "id", "left_semi"))
    bands = signed.select("id", F.posexplode("bands").alias("nth", "band"))
    buckets = cut_lineage(bands.groupBy("band").agg(F.count("id").alias("n"), F.expr(
        "min_by(id, xxhash64(id, band))").alias("hub")).filter("n > 1"))
    pairs = cut_lineage(bands.join(buckets, "band").filter("id <> hub").select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())
    found = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = cut_lineage(shingle_sets(given.join(found, "id", "left_semi").select("id", "text")))
    links = cut_lineage(similar_pairs(pairs, sets, threshold))

    classes = components(links)
    label = F.coalesce("component", "id").alias("label")
    mixed = cut_lineage(bands.join(buckets.select("band"), "band").join(classes, F.col("id") == F.col("node"), "left").select(
        "band", "nth", "id", label))
    several = mixed.groupBy("band").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x < y")
    mixed = cut_lineage(mixed.join(several.select("band"), "band", "left_semi").select("band", "nth", "id"))
    wide = cut_lineage(mixed.select("id").distinct().join(signed, "id").join(sets, "id"))  # few texts, read in each turn
    for low, high in ((0, 1), (1, 4), (4, BANDS)):
        here = mixed.filter((F.col("nth") >= low) & (F.col("nth") < high)).join(
            classes, F.col("id") == F.col("node"), "left").select("band", "id", label)
        placed = cut_lineage(place(here))
        if placed.isEmpty():
            continue
        more = cut_lineage(links_between(placed.join(wide, "id"), threshold))
        if not more.isEmpty():
            classes = components(classes.toDF("a", "b").union(more))
    return members.join(classes, F.col("first") == F.col("node"), "left").select(
        F.col("id").alias(id_col), F.coalesce("component", "first").alias("class_id")
    ).withColumn("kept", F.col(id_col) == F.col("class_id"))
