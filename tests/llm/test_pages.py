"""Article extraction on pages written for these tests."""

import numpy as np

from coppice.llm.page_layouts import annotated_pages
from coppice.llm.page_text import article_model, extract_main_text, main_texts, node_labels
from coppice.llm.page_tree import PageTrees

PROSE = "The river ran low that summer, and nobody in the valley could say when the rain would come back."
PAGE = f"""<!doctype html><html><head><title>Not text</title><style>p {{}}</style></head><body>
<div id="topbar"><a href="/">Home</a> <a href="/news">News</a></div>
<div class="cookie-consent">We use cookies. <button>OK</button></div>
<div class="layout"><div class="post-content"><h1>Low&nbsp;water</h1><p>{PROSE}
   {PROSE} <a href="/x">More</a> &lt;here&gt;.<p>Yes.<ul><li>One<li>Two &amp; three</ul>
   <div class="ad">Buy now! Cheap pumps.</div><p>{PROSE}</p>
   <form><label>Your mail</label><input></form></div>
<div class="sidebar"><h3>Popular</h3><ul><li><a href="/1">Rain</a></li><li><a href="/2">Wind</a></li></ul></div></div>
<div id="comments"><h3>2 comments</h3><div>{PROSE}</div><div>{PROSE} {PROSE}</div></div>
<script>document.write("<p>no</p>")</script><footer>&copy; The Valley Paper"""


def test_article_without_its_surroundings():
    want = ["Low water", f"{PROSE} {PROSE} More <here>.", "Yes.", "One", "Two & three", PROSE]
    assert main_texts([PAGE], article_model())[0].split("\n") == want


def test_unseen_layouts_are_read_right():
    trees = PageTrees(annotated_pages(300, seed=99))
    labels = node_labels(trees)
    keep = trees.best_choice(article_model().log_odds(trees.features()))
    runs = np.array(list(trees.texts))
    assert (keep[runs] == labels[runs]).mean() > 0.995


def test_choice_is_the_best_that_no_parent_contradicts():
    trees = PageTrees(["<div><p>a</p><div><p>b</p><p>c</p></div></div><p>d</p>"])
    n, parent = len(trees.parent), trees.parent
    for seed in range(20):
        score = np.random.default_rng(seed).normal(size=n)
        options = ((np.arange(2**n)[:, None] >> np.arange(n)) & 1).astype(bool)
        sound = np.all([options[:, k] <= (options[:, p] if p >= 0 else True) for k, p in enumerate(parent)], axis=0)
        keep = trees.best_choice(score)
        assert all(p < 0 or keep[p] or not keep[k] for k, p in enumerate(parent))
        assert np.isclose(score[keep].sum(), (options[sound] @ score).max())


def test_odd_pages(spark):
    long = "<article>" + f"<p>{PROSE}</p>" * 3000 + "</article>"
    pages = [None, "", "  ", "plain words only", "<", "<p", "a < b <!-- open", "<div>" * 3000, long, PAGE, PAGE, "<a href='x>y</a>"]
    rows = spark.createDataFrame([(i, None, html, "kept out", 7) for i, html in enumerate(pages)],
                                 "page_id long, url string, html string, text string, n_chars long").repartition(2)
    got = {r["page_id"]: r for r in extract_main_text(rows).collect()}
    assert rows.sparkSession and len(got) == len(pages) and got[0].asDict() == {"page_id": 0, "url": None, "text": "", "n_chars": 0}
    assert got[1]["text"] == got[2]["text"] == got[7]["text"] == ""
    assert got[8]["text"].split("\n") == [PROSE] * 3000 and got[9]["text"] == got[10]["text"] != ""
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())
    assert extract_main_text(rows.limit(0)).count() == 0
