"""Annotated page layouts, from which the article model learns.

Pages are put together from sections that web sites have: menus, banners, sidebars, notices,
adverts, forms, comments and an article. Names of elements vary and are sometimes missing, so
that structure has to tell them apart. The text of articles begins with a mark in every block. All
words are made up.
"""

from __future__ import annotations

from random import Random

#: Stands at the start of each block of an article; a private-use character.
MARK = "\ue000"

SYLLABLES = "ka lo mi ter san vel dor ni ush ba rel tin go fa mor el is an qui ost".split()


class _Writer:
    """Composes one page; ``named`` is how often sections carry a telling name."""

    def __init__(self, random: Random):
        self.r = random
        self.named = random.choice([0.97, 0.97, 0.7])

    def words(self, n: int) -> str:
        return " ".join("".join(self.r.choices(SYLLABLES, k=self.r.randint(1, 4))) for _ in range(n))

    def prose(self, n: int) -> str:
        out = []
        while n > 0:
            k = min(n, self.r.randint(1, 25))
            out.append(self.words(k).capitalize() + self.r.choice([".", ".", ".", "", "!", ",", " &amp;", " |"]))
            n -= k
        return " ".join(out)

    def length(self) -> int:
        """Blocks of an article have one word as well as hundreds."""
        return self.r.choice([1, 2, self.r.randint(1, 8), self.r.randint(5, 40), self.r.randint(20, 90), self.r.randint(60, 300)])

    def box(self, tags: str, names: str, inner: str, sure: bool = False) -> str:
        """An element with one of the tags, or a division that one of the names describes."""
        if self.r.random() < 0.45:
            tag = self.r.choice(tags.split())
            return f"<{tag}>{inner}</{tag}>"
        if sure or self.r.random() < self.named:
            name = self.r.choice(names.split())
            name = self.r.choice([name, f"{name}-{self.words(1)}", f"{self.words(1)} {name}", f"site-{name}", name.capitalize() + "Box"])
            return f'<div {self.r.choice(["class", "class", "id"])}="{name}">{inner}</div>'
        return f"<div>{inner}</div>"

    def links(self, n: int) -> str:
        items = [f'<a href="/{self.words(1)}">{self.words(self.r.randint(1, 4))}</a>' for _ in range(n)]
        style = self.r.random()
        if style < 0.7:
            return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
        return self.r.choice([" ", " | ", "<br>"]).join(items) if style < 0.9 else "".join(f"<div>{x}</div>" for x in items)

    def blurb(self, most: int = 30) -> str:
        text = self.prose(self.r.randint(1, most))
        return self.r.choice([text, text, f"<p>{text}</p>", f"<p>{text}</p><p>{self.prose(self.r.randint(1, most))}</p>"])

    def menu(self) -> str:
        return self.box("nav nav menu", "nav menu navbar navigation breadcrumbs", self.links(self.r.randint(2, 14)))

    def advert(self) -> str:
        return self.box("aside", "ad ads advert sponsored promo banner", self.blurb(), sure=True)

    def notice(self) -> str:
        return self.box("dialog", "cookie notice consent newsletter popup alert", self.blurb() + "<button>OK</button>", sure=True)

    def form(self) -> str:
        return f'<form>{self.r.choice(["", self.words(2), f"<label>{self.words(3)}</label>"])}<input name="q"><button>{self.words(1)}</button></form>'

    def side(self) -> str:
        parts = [f"<h3>{self.words(2)}</h3>" + self.r.choice([self.links(self.r.randint(2, 9)), self.blurb()])
                 for _ in range(self.r.randint(1, 4))]
        return self.box("aside", "sidebar side widget related popular", "".join(parts), sure=True)

    def comments(self) -> str:
        one = lambda: self.r.choice(["<div>{}</div>", "<li>{}</li>", "<p>{}</p>"]).format(
            f"<b>{self.words(1)}</b> " + self.blurb(80))
        return self.box("section", "comments comment-list responses disqus replies", f"<h3>{self.words(2)}</h3>" * self.r.randint(0, 1)
                        + "".join(one() for _ in range(self.r.randint(1, 8))), sure=True).replace("<section>", '<section class="comments">')

    def head(self) -> str:
        inner = self.r.choice(["", f"<h1>{self.words(2)}</h1>", f"<div>{self.words(2)}</div>", f"<p>{self.words(5)}</p>"])
        return self.box("header", "header masthead topbar banner", inner + self.r.choice(["", self.menu(), self.form()]), sure=True)

    def foot(self) -> str:
        return self.box("footer", "footer copyright colophon", "&copy; " * self.r.randint(0, 1) + self.blurb()
                        + self.r.choice(["", "", self.links(4)]), sure=True)

    def block(self) -> str:
        text, kind = MARK + self.prose(self.length()), self.r.random()
        if kind < 0.72:
            return self.r.choice(["<p>{}</p>"] * 5 + ["<p>{}", "<p><b>{}<br>", "<p><b>{}</b></p>", '<p>{} <a href="/x">more text</a></p>',
                                                      "<div>{}</div>"]).format(text)
        if kind < 0.82:
            return f"<h2>{MARK}{self.words(self.r.randint(1, 8))}</h2><p>{text}</p>"
        if kind < 0.9:
            tag = self.r.choice(["ul", "ol"])
            return f"<{tag}>" + "".join(f"<li>{MARK}{self.prose(self.r.randint(1, 25))}</li>" for _ in range(self.r.randint(1, 7))) + f"</{tag}>"
        if kind < 0.94:
            row = lambda: "<tr>" + f"<td>{MARK}{self.words(2)}</td>" * 3 + "</tr>"
            return "<table>" + "".join(row() for _ in range(self.r.randint(1, 6))) + "</table>"
        return self.r.choice(["<blockquote><p>{}</p></blockquote>", "<figure><img src=x><figcaption>{}</figcaption></figure>",
                              "<section>{}</section>", "<pre>{}</pre>"]).format(text)

    def article(self) -> str:
        title = f"<h1>{MARK}{self.prose(self.r.randint(1, 14))}</h1>"
        blocks = [self.r.choice([title, title, title, f"<header>{title}</header>", ""])]
        blocks += [self.block() for _ in range(self.r.choice([1, 1, 2, 3, self.r.randint(3, 8), self.r.randint(5, 25)]))]
        for section in (self.advert, self.side, self.form, self.notice, self.menu, self.comments, self.foot):
            if self.r.random() < 0.07:
                blocks.insert(self.r.randint(1, len(blocks)), section())
        return self.box("article article main", "content article post entry story main-content post-body", "".join(blocks))

    def page(self) -> str:
        r = self.r
        maybe = lambda share, section: section() if r.random() < share else ""
        top = [maybe(0.5, self.head), maybe(0.8, self.menu), maybe(0.3, self.advert), maybe(0.2, self.notice), maybe(0.15, self.form)]
        r.shuffle(top)
        middle = [maybe(0.93, self.article), maybe(0.4, self.side), maybe(0.3, self.comments), maybe(0.2, self.advert)]
        if r.random() < 0.2:
            middle.insert(0, middle.pop(1))
        body = "".join(middle)
        for _ in range(r.choice([0, 0, 1, 2])):
            body = f'<div class="{r.choice(["container", "wrapper", "page", "row", "content"])}">{body}</div>'
        bottom = [maybe(0.85, self.foot), maybe(0.1, self.notice)]
        return f"<html><head><title>x</title></head><body>{''.join(top)}{body}{''.join(bottom)}</body></html>"


def annotated_pages(n: int, seed: int) -> list[str]:
    """``n`` pages whose articles are marked; the same for the same seed."""
    random = Random(seed)
    return [_Writer(random).page() for _ in range(n)]
