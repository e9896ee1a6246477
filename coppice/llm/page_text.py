"""The main text of web pages, by gradient-boosted trees over the nodes of their block trees.

The trees learn from annotated layouts, which ``page_layouts`` composes, since crawled pages carry
no labels. A page's nodes are then chosen together: a block can only stay inside one that stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coppice.llm.bpe import text_groups
from coppice.llm.page_layouts import MARK, annotated_pages
from coppice.llm.page_tree import PageTrees

#: Annotated pages that the trees learn from.
TRAINING_PAGES = 500


@dataclass
class BoostedTrees:
    """Complete binary trees whose leaves add up to the log-odds of a positive row.

    ``feature`` and ``limit`` hold the inner nodes of each tree level by level; a row goes right
    where its feature exceeds the limit.
    """

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            at = np.zeros(len(x), dtype=np.int64)
            while len(at) and at[0] < inner:
                at = 2 * at + 1 + (x[rows, feature[at]] > limit[at])
            total += leaf[at - inner]
        return total


def boost(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.25, bins: int = 32,
          ridge: float = 2.0) -> BoostedTrees:
    """Fit trees one after the other to the gradient of the logistic loss, on binned features."""
    n, width = x.shape
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins)[1:-1])).astype(x.dtype) for f in range(width)]
    cell = np.column_stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)]) + np.arange(width) * bins
    inner = 2**depth - 1
    start = float(np.log((y.sum() + 1) / (n - y.sum() + 1)))
    score = np.full(n, start)
    feature, limit = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf, dtype=x.dtype)
    leaf = np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        pull, bend = y - p, p * (1 - p)
        at = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            place = ((at - first)[:, None] * (width * bins) + cell).ravel()
            sums = [np.bincount(place, np.repeat(w, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2)
                    for w in (pull, bend)]
            (left, left_bend), (all_, all_bend) = sums, (s[:, :, -1:] for s in sums)
            gain = (left**2 / (left_bend + ridge) + (all_ - left)**2 / (all_bend - left_bend + ridge)
                    - all_**2 / (all_bend + ridge)).reshape(nodes, -1)
            best = gain.argmax(axis=1)
            for k in np.flatnonzero(gain[np.arange(nodes), best] > 1e-6):
                f, b = divmod(int(best[k]), bins)
                if b < len(edges[f]):
                    feature[t, first + k], limit[t, first + k] = f, edges[f][b]
            at = 2 * at + 1 + (x[np.arange(n), feature[t, at]] > limit[t, at])
        end = at - inner
        leaf[t] = rate * np.bincount(end, pull, inner + 1) / (np.bincount(end, bend, inner + 1) + ridge)
        score += leaf[t][end]
    return BoostedTrees(start, feature, limit, leaf)


def node_labels(trees: PageTrees) -> np.ndarray:
    """Whether each node holds marked text; the marks are taken out."""
    marked = np.zeros(len(trees.parent) + 1)
    for node, text in trees.texts.items():
        if MARK in text:
            marked[node + 1] = 1
            trees.texts[node] = text.replace(MARK, "")
    sums = np.cumsum(marked)
    return (sums[np.array(trees.end)] - sums[:-1] > 0).astype(float)


@lru_cache(maxsize=1)
def article_model(pages: int = TRAINING_PAGES, seed: int = 1) -> BoostedTrees:
    """The trees that tell blocks of an article from others, learned from annotated layouts."""
    trees = PageTrees(annotated_pages(pages, seed))
    labels = node_labels(trees)
    return boost(trees.features(), labels)


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """The article of every page, one line per block."""
    trees = PageTrees(pages)
    keep = trees.best_choice(model.log_odds(trees.features()))
    texts = [[] for _ in pages]
    page = np.searchsorted(trees.first, np.fromiter(trees.texts, np.int64, len(trees.texts)), "right") - 1
    for p, (node, text) in zip(page.tolist(), trees.texts.items()):
        if keep[node]:
            texts[p].append(text)
    return ["\n".join(lines) for lines in texts]


def extract_main_text(pages: DataFrame, html_col: str = "html", keep_cols: tuple[str, ...] = ("page_id", "url"),
                      model: BoostedTrees | None = None) -> DataFrame:
    """The columns to keep with every page's main ``text`` and its length ``n_chars``.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and readers' comments. Character references are decoded, white space inside a block
    becomes one space, and blocks are joined in page order by line ends. Pages of any length are
    read whole; a null or empty page and one without an article give an empty text. Repeated rows
    are treated alike.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or article_model())
    kept = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in keep_cols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for group in text_groups([x or "" for x in batch.column(len(keep_cols)).to_pylist()], 1 << 20):
                texts = main_texts(group, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(done, len(group)) for k in range(len(keep_cols))),
                     pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    [*keep_cols, "text", "n_chars"])
                done += len(group)

    return pages.select(*keep_cols, html_col).mapInArrow(run, f"{kept}, text string, n_chars long")
