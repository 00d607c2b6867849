"""Generate synthetic labelled HTML pages in common layouts, for training without labelled data.

The words are random, so a model can learn only from structure. Pages identify their regions with
semantic tags, class names, both or neither, and articles range from one line to many paragraphs.
As on real pages, class names may be compound, mixed with meaningless names, or misleading.
"""

from __future__ import annotations

import random
from functools import partial

# Maps each page role to its semantic tag and commonly used class names.
_ROLE_MARKUP = {
    "story": (
        "article",
        ["post", "entry-content", "story", "article-body", "content", "main"],
    ),
    "main": ("main", ["main", "content", "primary", "page-body"]),
    "menu": (
        "nav",
        ["menu", "navbar", "breadcrumbs", "main-nav", "related", "share", "tags"],
    ),
    "header": ("header", ["header", "masthead", "site-header", "topbar"]),
    "footer": ("footer", ["footer", "site-footer", "copyright"]),
    "sidebar": ("aside", ["sidebar", "widget", "side"]),
    "notice": (
        "div",
        ["ad", "advert", "cookie-notice", "promo", "sponsored", "newsletter"],
    ),
    "form": ("form", ["login", "search-form"]),
    "comments": (
        "section",
        ["comments", "comment", "comment-list", "replies", "discussion"],
    ),
}

# Common variations of a class name. The second placeholder is filled with a random word.
_NAME_TEMPLATES = [*["{}"] * 8, "{}box", "{}-wrap", "{} {}", "{1} {0}", "{1}-{0}"]

# Topic-based IDs for article sections and headings that resemble boilerplate names.
_TOPIC_TEMPLATES = [
    "discussion",
    "related-{}",
    "side-{}",
    "{}-search",
    "social-{}",
    "legal-{}",
    "{}-share",
]

# Probability that a role is left unmarked on a page that uses role markup. Other roles use 5%.
_UNMARKED_PROBABILITIES = {"notice": 0.15, "comments": 0.2}

# Opening and closing tags that wrap an article's paragraphs: all together, in groups, or singly.
_WRAPPERS = [
    *[("", "")] * 5,
    ("<div>", "</div>"),
    ("<section>", "</section>"),
    ("<div class='text'>", "</div>"),
    ("<div><div>", "</div></div>"),
]

# Blocks inserted between an article's paragraphs, as (outer tag, inner tag, max inner elements).
_EMBEDDED_BLOCKS = [
    ("", "h2", 1),
    ("", "pre", 1),
    ("blockquote", "p", 2),
    ("ul", "li", 6),
    ("tr", "td", 5),
]


def generate_example_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` (HTML, main text) pairs, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 10))) for _ in range(5000)
    ]
    return [_PageGenerator(rng, words).compose() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: random.Random, words: list[str]):
        self._chance, self._words = rng, words
        self._style = rng.choice(["tags", "classes", "bare"] * 2 + ["both"])
        self._main_blocks: list[str] = []

    def compose(self) -> tuple[str, str]:
        boilerplate_density = self._chance.choice([0, 0.1, 0.6, 1, 1, 1, 1])
        top_builders = (
            self._notice,
            self._header,
            self._menu,
            self._notice,
            self._sidebar,
        )
        top = self._some(*top_builders, share=0.5 * boilerplate_density)
        middle = (
            self._some(self._menu, self._notice, share=0.15 * boilerplate_density)
            + self._story()
        )
        after_story_builders = (
            self._notice,
            self._menu,
            self._teasers,
            self._comments,
            self._form,
        )
        middle += self._some(*after_story_builders, share=0.2 * boilerplate_density)
        if self._chance.random() < 0.5:
            middle = self._part("main", middle)
        bottom = self._some(
            self._sidebar, self._form, self._notice, share=0.3 * boilerplate_density
        )
        bottom += self._some(self._footer, share=boilerplate_density)
        layout_templates = [
            *["{}{}{}"] * 6,
            "<div class='wrapper'>{}{}{}</div>",
            "<div id='content'>{}{}{}</div>",
            "{}<div><div class='row'>{}</div></div>{}",
            "<table><tr><td>{}<td>{}<tr><td>{}</table>",
            "<form method='post'>{}{}{}</form>",
        ]
        body = self._chance.choice(layout_templates).format(top, middle, bottom)
        return f"<html><body>{body}</body></html>", "\n\n".join(self._main_blocks)

    def _story(self) -> str:
        if self._chance.random() < 0.03:
            return ""
        title_tag = self._chance.choice(["h1"] * 6 + ["h2", "h2", "div"])
        title = self._some(lambda: self._kept(title_tag, self._text(1, 14)), share=0.85)
        if self._chance.random() < 0.2:
            title = self._part("header", title)
        build_comments = partial(self._comments, in_story=True)
        boilerplate_builders = (
            self._sidebar,
            self._menu,
            self._form,
            self._footer,
            self._advert,
            build_comments,
        )
        body = self._sections() if self._chance.random() < 0.15 else self._body()
        inner_html = (
            title
            + body
            + self._some(*boilerplate_builders, share=0.1 * (self._style != "bare"))
        )
        return (
            inner_html
            if self._chance.random() < 0.12
            else self._part("story", inner_html)
        )

    def _sections(self) -> str:
        """Generate a body split into sections, with a topic ID on each section or its heading."""
        tag = self._chance.choice(["section", "section", "div", None])

        def build_section() -> str:
            topic = self._chance.choice([*_TOPIC_TEMPLATES, *["{}"] * 7]).format(
                self._word()
            )
            heading = self._kept("h2", self._text(1, 5))
            body = self._body(most=3)
            if tag is None:
                return heading.replace("<h2>", f"<h2 id='{topic}'>") + body
            return f"<{tag} id='{topic}'>{heading}{body}</{tag}>"

        return self._some(partial(self._body, most=3)) + self._repeat(
            build_section, 1, 4
        )

    def _body(self, most: int = 30) -> str:
        num_paragraphs = min(most, self._chance.choice([1, 1, 2, 3, 5, 8, 13, 30]))
        max_words = (
            self._chance.choice([3, 30, 90, 90, 250]) if self._style != "bare" else 120
        )
        tag = self._chance.choice(["p"] * 5 + ["div"])
        opening_tags, closing_tags = self._chance.choice(_WRAPPERS)
        new_wrapper_prob = self._chance.choice([0, 0.3, 1])
        parts = []
        for _ in range(num_paragraphs):
            parts.append(self._paragraph(tag, max_words))
            parts.append(self._some(self._inset, self._inset, self._advert, share=0.06))
            parts.append(
                self._some(lambda: closing_tags + opening_tags, share=new_wrapper_prob)
            )
        return opening_tags + "".join(parts) + closing_tags

    def _paragraph(self, tag: str, max_words: int) -> str:
        prefix = self._text(1, 4)
        rest = self._text(0, max_words)
        self._main_blocks.append(f"{prefix} {rest}".strip())
        prefix_template = self._chance.choice(
            ["{}", "{}", "{}", "<b>{}</b>", "<a href='/'>{}</a>"]
        )
        return f"<{tag}>{prefix_template.format(prefix)} {rest}</{tag}>"

    def _inset(self) -> str:
        outer_tag, inner_tag, max_items = self._chance.choice(_EMBEDDED_BLOCKS)
        items = self._repeat(
            lambda: self._kept(inner_tag, self._text(1, 15)), 1, max_items
        )
        items = f"<{outer_tag}>{items}</{outer_tag}>" if outer_tag else items
        return f"<table>{items}</table>" if outer_tag == "tr" else items

    def _menu(self) -> str:
        return self._part("menu", self._some(self._heading, share=0.2) + self._links())

    def _header(self) -> str:
        site_name_template = self._chance.choice(
            ["<h1>{}</h1>", "<a href='/'>{}</a>", "<div>{}</div>"]
        )
        inner_html = site_name_template.format(self._text(1, 4)) + self._some(
            self._blurb, self._menu
        )
        return self._part("header", inner_html)

    def _footer(self) -> str:
        return self._part("footer", self._some(self._links, share=0.3) + self._blurb())

    def _sidebar(self) -> str:
        inner_html = self._chance.choice(
            [self._links, self._links, self._blurb, self._teasers]
        )()
        return self._part(
            "sidebar", self._some(self._heading, self._blurb) + inner_html
        )

    def _teasers(self) -> str:
        def build_teaser() -> str:
            return self._part(
                "story", f"<h3>{self._link()}</h3><p>{self._text(5, 25)}</p>"
            )

        return (
            f"<div>{self._some(self._heading)}{self._repeat(build_teaser, 2, 4)}</div>"
        )

    def _notice(self) -> str:
        return self._part("notice", self._blurb() + self._some(self._link, share=0.3))

    def _advert(self) -> str:
        """Generate an inline ad, distinguishable from a paragraph only by its class or links."""
        if self._style == "bare":
            return f"<div>{self._link()} | {self._link()}</div>"
        return f"<div class='{self._name(_ROLE_MARKUP['notice'][1])}'>{self._blurb()}</div>"

    def _form(self) -> str:
        fields = self._repeat(
            lambda: f"<p><label>{self._text(1, 4)}</label><input></p>", 1, 3
        )
        return self._part("form", self._some(self._heading, self._blurb) + fields)

    def _comments(self, in_story: bool = False) -> str:
        template = self._chance.choice(
            [
                "<div>{}<p>{}</p></div>",
                "<article><div>{}</div><div class='content'><p>{}</p></div></article>",
                "<ol><li>{} {}</li></ol>",
                "<p>{} {}</p>",
            ]
        )
        posts = self._repeat(
            lambda: template.format(self._some(self._link), self._text(2, 90)), 1, 5
        )
        inner_html = self._some(self._heading) + posts
        if not in_story:
            return self._part("comments", inner_html)
        tag = self._chance.choice(["div", "section"])
        return f"<{tag} class='{self._name(_ROLE_MARKUP['comments'][1][:-1])}'>{inner_html}</{tag}>"

    def _links(self) -> str:
        if self._chance.random() < 0.3:
            return self._repeat(lambda: f"{self._link()} | ", 1, 6)
        return f"<ul>{self._repeat(lambda: f'<li>{self._link()}</li>', 1, 7)}</ul>"

    def _link(self) -> str:
        return f"<a href='/'>{self._text(1, 5)}</a>"

    def _heading(self) -> str:
        return f"<h3>{self._text(1, 4)}</h3>"

    def _blurb(self) -> str:
        text = self._text(1, 15 if self._style == "bare" else 70)
        return self._chance.choice([text, f"<p>{text}</p>"])

    def _part(self, role: str, inner_html: str) -> str:
        """Wrap ``inner_html`` in an element that usually marks its role in the page's style."""
        tag, class_names = _ROLE_MARKUP[role]
        if self._style == "bare" or self._chance.random() < _UNMARKED_PROBABILITIES.get(
            role, 0.05
        ):
            return f"<div>{inner_html}</div>"
        attr_name = self._chance.choice(["class", "id"])
        attr_value = self._name(class_names)
        if role == "story" and self._chance.random() < 0.15:
            misleading_prefix = self._chance.choice(
                ["comments", "sidebar", "ads", "sponsored"]
            )
            attr_name = "class"
            attr_value = f"{attr_value} {misleading_prefix}-{self._word()}"
        attr_html = f" {attr_name}='{attr_value}'"
        if self._style == "classes":
            tag = "div"
        elif self._style == "tags" and tag not in ("div", "section"):
            attr_html = ""
        return f"<{tag}{attr_html}>{inner_html}</{tag}>"

    def _name(self, class_names: list[str]) -> str:
        return self._chance.choice(_NAME_TEMPLATES).format(
            self._chance.choice(class_names), self._word()
        )

    def _word(self) -> str:
        return "".join(self._chance.choices(self._words, k=2))

    def _kept(self, tag: str, text: str) -> str:
        self._main_blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _text(self, least: int, most: int) -> str:
        num_words = least + round((most - least) * self._chance.random() ** 2)
        punctuation = self._chance.choices(["", ",", "."], [12, 1, 1], k=num_words)
        return " ".join(
            map(
                str.__add__, self._chance.choices(self._words, k=num_words), punctuation
            )
        )

    def _some(self, *builders, share: float = 0.5) -> str:
        return "".join(
            builder() for builder in builders if self._chance.random() < share
        )

    def _repeat(self, builder, least: int, most: int) -> str:
        return "".join(builder() for _ in range(self._chance.randint(least, most)))
