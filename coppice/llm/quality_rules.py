"""Quality rules whose cutoffs come from quantile sketches of each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from coppice.llm.text import IS_SPACE, mix, slices, window_hashes
from coppice.session import cut_lineage

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long"
SYMBOLS = b"#*$%&|<>"
#: Shares judged against their group's usual range, with the slack granted to a group that
#: shows no spread at all.
SHARES = {"symbols": 0.02, "capitals": 0.1, "repeats": 0.25, "dup_lines": 0.1, "word_length": 1.0}

_COUNTED = np.zeros(256, dtype=np.uint8)
_COUNTED[list(SYMBOLS)] = 1
_CAPITAL = np.zeros(256, dtype=np.uint8)
_CAPITAL[65:91] = 1
_LETTER = (~IS_SPACE & ((np.arange(256) & 0xC0) != 0x80)).astype(np.uint8)


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def _repeated_lines(text: str | None) -> int:
    if not text or "\n" not in text:
        return 0
    lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _measure(texts: pa.Array) -> list[np.ndarray]:
    parts: list[list[np.ndarray]] = []
    for part in slices(texts):
        rows = part.row_of_word
        windows = part.window_starts(3)
        keys = mix(window_hashes(part.hashes(), windows, 3) + rows[windows].astype(np.uint64))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        found = np.zeros(len(keys), dtype=bool)
        found[order[1:][same]] = found[order[:-1][same]] = True
        covered = np.zeros(len(part.starts), dtype=np.uint8)
        for k in range(3):
            covered[windows[found] + k] = 1
        parts.append([part.counts, _per_row(_LETTER[part.data], part.offsets),
                      _per_row(_COUNTED[part.data], part.offsets), _per_row(covered, part.first),
                      _per_row(_CAPITAL[part.data], part.offsets)])
    return [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The given columns without the text, with word, symbol and repetition counts of the text.

    ``n_repeat_words`` counts the words in three-word windows that the text holds twice or
    more, ``n_dup_lines`` the lines with a word that equal an earlier line. A null text has
    none of anything.
    """
    keep = [f for f in docs.schema if f.name != text_col]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in keep), MEASURES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col)
            words, chars, symbols, repeats, capitals = _measure(texts)
            lines = [_repeated_lines(x) for x in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in keep]
                + [pa.array(x, pa.int64()) for x in (words, chars, symbols, lines, repeats, capitals)],
                [f.name for f in keep] + [x.split()[0] for x in MEASURES.split(", ")])

    return docs.mapInArrow(run, schema)


def _shares() -> dict[str, Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {"symbols": F.col("n_symbols") / chars, "capitals": F.col("n_capitals") / chars,
            "repeats": F.col("n_repeat_words") / words, "dup_lines": F.col("n_dup_lines") / words,
            "word_length": F.col("word_chars") / words}


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  group_cols: tuple[str, str] = ("lang", "source"), fence: float = 3.0,
                  least_rows: int = 200) -> DataFrame:
    """Judge every document by fixed base rules and by what is usual in its own group.

    The base rules fail texts of under 50 words and texts with over half their words in
    repeated windows. Of the texts that pass, each language and source sketches the shares in
    ``SHARES``; a text is kept if none exceeds the upper quartile by more than ``fence`` times
    the interquartile range plus the slack. Sources with fewer than ``least_rows`` such texts
    use the merged sketches of their language, and small languages those of the whole corpus.

    Returns the id, the measures, ``base_failed``, ``kept`` and ``reasons`` (the shares that
    were out of range). Null languages and sources form groups of their own; null or empty
    texts fail the base rules; repeated rows are judged one by one.
    """
    lang, source = group_cols
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"),
                       F.col(lang).cast("string").alias("_lang"),
                       F.col(source).cast("string").alias("_source"))
    measured = cut_lineage(text_measures(rows, "_text")).withColumn(
        "base_failed", (F.col("n_words") < 50)
        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    shares = _shares()
    sketches = (measured.filter(~F.col("base_failed")).groupBy("_lang", "_source")
                .agg(F.count(F.lit(1)).alias("_n"),
                     *[F.kll_sketch_agg_double(v, F.lit(400)).alias(k) for k, v in shares.items()]))
    sketches = cut_lineage(sketches)
    merged = [F.sum("_n").alias("_n"), *[F.kll_merge_agg_double(k).alias(k) for k in shares]]
    by_lang, overall = sketches.groupBy("_lang").agg(*merged), sketches.agg(*merged)

    def fences(sketch: DataFrame, name: str) -> DataFrame:
        def fence_of(k: str) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(F.col(k), F.lit(q)) for q in (0.25, 0.75))
            return (high + fence * (high - low) + SHARES[k]).alias(k)
        keys = [c for c in ("_lang", "_source") if c in sketch.columns]
        return sketch.filter(F.col("_n") >= (least_rows if keys else 1)).select(
            *keys, F.struct(*[fence_of(k) for k in shares]).alias(name))

    langs = fences(by_lang, "_of_lang").withColumnRenamed("_lang", "_l")
    own = fences(sketches, "_of_source").withColumnsRenamed({"_lang": "_l", "_source": "_s"})
    judged = (measured
              .join(own, F.col("_lang").eqNullSafe(F.col("_l"))
                    & F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_l", "_s")
              .join(langs, F.col("_lang").eqNullSafe(F.col("_l")), "left"))
    whole = fences(overall, "_of_all").first()  # one row
    bounds = whole["_of_all"].asDict() if whole else dict.fromkeys(shares, 0.0)
    limit = {k: F.coalesce(F.col(f"_of_source.{k}"), F.col(f"_of_lang.{k}"), F.lit(bounds[k]))
             for k in shares}
    reasons = F.filter(F.array(*[F.when(shares[k] > limit[k], F.lit(k)) for k in shares]),
                       lambda x: x.isNotNull())
    return judged.withColumn("reasons", reasons).select(
        F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("reasons") == 0)).alias("kept"), "reasons")
