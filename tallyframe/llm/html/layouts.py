"""Generate synthetic labelled pages from common web layouts and random filler text.

Crawl data is rarely labelled, and pages that can be labelled from semantic markup are the easy
cases. These pages train the model on the hard ones: uninformative or misleading class names,
adverts and forms inside the article, and comments longer than the article. The filler vocabulary
is arbitrary.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from tallyframe.llm.html.dom import LABEL_ATTRIBUTE

# Semantic tag and common class names for each page section.
_PAGE_SECTIONS = {
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "nav menu main-menu navbar breadcrumbs"),
    "notice": ("div", "cookie-banner consent notice alert"),
    "advert": ("div", "ad advert ad-slot sponsored promo"),
    "sidebar": ("aside", "sidebar side-rail widget"),
    "teasers": ("section", "related related-posts recommended"),
    "share": ("div", "share social-links tags"),
    "form": ("div", "newsletter subscribe search"),
    "comments": ("section", "comments comment-list discussion responses"),
    "comment": ("article", "comment reply item"),
    "footer": ("footer", "footer site-footer legal"),
    "article": ("article", "article post story entry content"),
    "top": ("header", "entry-header post-head title"),
    "body": ("div", "article-body entry-content text"),
    "section": ("section", "section part block"),
    "main": ("main", "main content primary"),
    "wrapper": ("div", "wrapper page container row has-sidebar"),
}
_CODE_WRAPPERS = (
    "<div class=listing>{}</div>",
    "<div class=language><div class=code>{}</div></div>",
    "<figure class=code>{}</figure>",
)
_FILLER_WORDS = "a an the of and to in on river stone window garden evening remember different".split()
_BOILERPLATE_LINES = (
    "We use cookies.",
    "Advertisement",
    "Subscribe to our newsletter.",
    "All rights reserved.",
    "&copy; 2020",
)


class _PageGenerator:
    """Generate one page, with per-page rates of semantic tags and descriptive class names."""

    def __init__(self, seed: str) -> None:
        self._random = random.Random(seed)
        self._semantic, self._telling = self._random.choices((0, 0.6, 1), k=2)
        self._nameless = self._chance(0.2)
        paragraph_variants = (
            "<p class=x>{}",
            "<div>{}</div>",
            "<div class=x>{}</div>",
            "{}<br>",
        )
        self._paragraph = self._pick(*["<p>{}</p>"] * 8, *paragraph_variants)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, *options):
        return self._random.choice(options)

    def _count(self, max_count: int) -> int:
        return round(max_count ** self._random.random())

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        shuffled = self._random.sample(builders, len(builders))
        return "".join(build() for build in shuffled if self._chance(probability))

    def _words(self, max_count: int, min_words: int = 1) -> str:
        return " ".join(
            self._random.choices(
                _FILLER_WORDS, k=min_words - 1 + self._count(max_count)
            )
        )

    def _prose(self, max_count: int = 120) -> str:
        link = f" {self._link(4)} {self._words(20, 4)}" if self._chance(0.12) else ""
        return (
            self._words(max_count, self._pick(1, 8, 20))
            + link
            + self._pick(*".....!?", "")
        )

    def _link(self, max_words: int) -> str:
        return f"<a href=/>{self._words(max_words)}</a>"

    def _links(self, max_words: int = 2) -> str:
        outer_template, item_template = self._pick(
            ("<ul>{}</ul>", "<li>{}"), ("{}", "{} | "), ("{}", "<div>{}</div>")
        )
        count = 2 + self._count(10)
        return outer_template.format(
            "".join(item_template.format(self._link(max_words)) for _ in range(count))
        )

    def _heading(self) -> str:
        return "<h{0}>{1}</h{0}>".format(self._pick(2, 3, 4), self._words(8))

    def _blurb(self) -> str:
        boilerplate = self._pick(*_BOILERPLATE_LINES) if self._chance(0.3) else ""
        link = self._link(3) if self._chance(0.4) else ""
        return self._pick("<p>{}</p>", "{}").format(
            f"{boilerplate} {self._prose(50)} {link}"
        )

    def _wrapper(self, section: str, label: int | None = 0) -> str:
        """Return a format string that wraps content in the section's start and end tags."""
        tag, class_names = _PAGE_SECTIONS[section]
        tag = tag if self._chance(self._semantic) else "div"
        class_name = self._pick(*class_names.split())
        if not self._chance(self._telling):
            has_class = not self._nameless and self._chance(
                0.9 if tag == "div" else 0.4
            )
            class_name = f"x{self._random.randrange(999)}" if has_class else ""
        label_attribute = "" if label is None else f" {LABEL_ATTRIBUTE}={label}"
        inner_template = self._pick(
            *["{}"] * 12, "<div>{}</div>", "<div class=inner><div>{}</div></div>"
        )
        return f"<{tag} class='{class_name}'{label_attribute}>{inner_template}</{tag}>"

    def _menu(self) -> str:
        return self._wrapper("menu").format(self._links())

    def _header(self) -> str:
        site_name = self._pick("<div>{}</div>", "<p>{}</p>", "{}", "<h1>{}</h1>")
        site_name = site_name.format(self._pick("site", "<a href=/>site</a>"))
        return self._wrapper("header").format(
            site_name + self._some(0.4, self._menu, self._blurb)
        )

    def _notice(self) -> str:
        return self._wrapper("notice").format(
            self._blurb() + self._pick("", "<button>OK</button>")
        )

    def _advert(self) -> str:
        return self._wrapper("advert").format(
            self._pick(*[self._blurb()] * 2, self._link(12))
        )

    def _aside_line(self) -> str:
        """Generate a boilerplate paragraph that differs from article text only by class name."""
        class_names = _PAGE_SECTIONS[self._pick("notice", "advert")][1].split()
        return f"<p class={self._pick(*class_names)} {LABEL_ATTRIBUTE}=0>{self._prose()}</p>"

    def _inline_advert(self) -> str:
        class_name = self._pick(*_PAGE_SECTIONS["advert"][1].split())
        generate_text = self._pick(self._words, self._prose)
        return (
            f"<span class={class_name} {LABEL_ATTRIBUTE}=0>{generate_text(30)}</span>"
        )

    def _share(self) -> str:
        return self._wrapper("share").format(self._links())

    def _form(self) -> str:
        form = f"<form {LABEL_ATTRIBUTE}=0>{self._blurb()}<input><button>OK</button></form>"
        return self._pick(form, self._wrapper("form").format(self._blurb() + form))

    def _teasers(self) -> str:
        card_template = self._pick(
            "<div class=card>{}</div>", "<article>{}</article>", "<li>{}</li>"
        )
        cards = (
            f"<h3>{self._link(9)}</h3><p>{self._prose(40)}</p>"
            for _ in range(self._count(6))
        )
        listing = self._pick("".join(map(card_template.format, cards)), self._links(10))
        return self._wrapper("teasers").format(self._some(0.7, self._heading) + listing)

    def _sidebar(self) -> str:
        paragraphs = "".join(f"<p>{self._prose()}</p>" for _ in range(self._count(3)))
        widgets = self._some(0.3, self._links, self._advert, self._teasers, self._form)
        intro = self._some(0.6, self._heading) + self._pick(paragraphs, self._links(6))
        return self._wrapper("sidebar").format(intro + widgets)

    def _comments(self) -> str:
        comment_template = self._pick(
            *[self._wrapper("comment")] * 3, "<li>{}</li>", "{}"
        )
        author_template = self._pick(
            "<div class=by>{}</div>", "<b>{} says:</b>", "<a href=/>{}</a>", ""
        )
        text_template = self._pick(
            "<p>{}</p>", "<p>{}</p><a href=/>Reply</a>", "<div>{}</div>"
        )
        comments = (
            comment_template.format(
                author_template.format(self._words(3))
                + text_template.format(self._prose())
            )
            for _ in range(self._count(25))
        )
        heading = self._pick("<h3>Comments</h3>", self._heading(), "")
        return self._wrapper("comments").format(
            heading + "".join(comments) + self._some(0.3, self._form)
        )

    def _footer(self) -> str:
        return self._wrapper("footer").format(
            self._some(0.5, self._links) + self._blurb()
        )

    def _block(self) -> str:
        """Generate one article block. It counts as content even if it resembles boilerplate."""
        if self._chance(0.8):
            boilerplate = self._pick(*_BOILERPLATE_LINES)
            return self._paragraph.format(
                boilerplate if self._chance(0.03) else self._prose()
            )
        outer_template, item_template, max_items = self._pick(
            *[("{}", "<h2>{}</h2>", 1), ("<ul>{}</ul>", "<li>{}</li>", 8)] * 2,
            ("<blockquote>{}</blockquote>", self._pick("<p>{}</p>", "{}"), 2),
            ("<table>{}</table>", "<tr><td>{0}<td>{0}", 6),
            ("<figure><img>{}</figure>", "<figcaption>{}</figcaption>", 1),
            *[(self._pick("{}", *_CODE_WRAPPERS), "<pre>{}</pre>", 1)] * 2,
        )
        generate_text = self._pick(self._words, self._prose)
        return outer_template.format(
            "".join(
                item_template.format(generate_text(12))
                for _ in range(self._count(max_items))
            )
        )

    def _stretch(self) -> str:
        blocks = "".join(self._block() for _ in range(self._count(14) - 1))
        return self._paragraph.format(self._prose()) + blocks

    def _article(self, headline: str) -> str:
        boilerplate_builders = (
            *(self._advert, self._advert, self._aside_line, self._share),
            *(self._teasers, self._form, self._sidebar, self._inline_advert),
        )
        section_template = self._wrapper("section", None) if self._chance(0.2) else "{}"
        if self._chance(0.12):
            section_template = self._wrapper("section", None).format(
                self._heading() + "{}"
            )
        body = "".join(
            section_template.format(self._stretch())
            + self._some(0.07, *boilerplate_builders)
            for _ in range(self._count(4))
        )
        body = self._some(0.3 * (section_template != "{}"), self._stretch) + body
        header = self._pick(*["<h1>{}</h1>"] * 6, "<h2>{}</h2>", "").format(headline)
        if header and self._chance(0.3):
            lead = self._pick("", f"<p class=lead>{self._prose(20)}</p>")
            header = self._wrapper("top", None).format(header + lead)
        if self._chance(0.35):
            body = self._wrapper("body", None).format(body)
        suffix = self._some(0.12, self._share, self._comments, self._footer)
        if header and self._chance(0.1):
            labelled_header = header.replace(">", f" {LABEL_ATTRIBUTE}=1>", 1)
            return labelled_header + self._wrapper("article", 1).format(body + suffix)
        prefix = self._some(0.05, self._menu, self._advert)
        return self._wrapper(self._pick("article", "article", "main"), 1).format(
            prefix
            + header
            + self._some(0.08, self._share, self._advert)
            + body
            + suffix
        )

    def _table(self, headline: str, columns: list[str]) -> str:
        """Generate a layout table whose cells contain page sections or unwrapped text."""

        def build_row() -> str:
            return f"<tr {LABEL_ATTRIBUTE}=0><td>{self._pick(self._links, self._blurb)()}</td></tr>"

        cells = [f"<td>{column}</td>" for column in columns]
        if self._chance(0.6):
            cells[0] = f"<td {LABEL_ATTRIBUTE}=0>{self._links()}</td>"
            cells[1] = (
                f"<td {LABEL_ATTRIBUTE}=1><h1>{headline}</h1>{self._stretch()}</td>"
            )
        header_row = self._some(0.7, build_row)
        footer_row = self._some(0.7, build_row)
        return f"<table>{header_row}<tr>{''.join(cells)}</tr>{footer_row}</table>"

    def html(self) -> str:
        """Generate a full page with its article and boilerplate labelled."""
        headline = self._words(10, 3)
        title = self._pick(headline, f"{headline} | site", "site")
        main_column = self._some(0.15, self._menu, self._advert) + self._article(
            headline
        )
        main_column += self._some(
            0.3, self._comments, self._teasers, self._advert, self._form
        )
        if self._chance(0.5):
            main_column = self._wrapper("main", None).format(main_column)
        columns = [
            self._some(0.2, self._sidebar),
            main_column,
            self._some(0.4, self._sidebar),
        ]
        if self._chance(0.1):
            columns = [self._table(headline, columns)]
        body = self._pick("{}", self._wrapper("wrapper", None)).format("".join(columns))
        body = (
            self._some(0.45, self._header, self._menu, self._notice, self._advert)
            + body
        )
        body += self._some(0.8, self._footer) + self._some(0.2, self._notice)
        page_template = self._pick(
            *["{}"] * 6, *[self._wrapper("wrapper", None)] * 3, "<form>{}</form>"
        )
        return f"<title>{title}</title>{page_template.format(body)}"

    def fragment(self) -> str:
        """Generate a page with no layout wrappers and its blocks directly under the body."""
        blocks = self._pick("", f"<h1>{self._words(8)}</h1>") + self._stretch()
        menu = self._some(0.3, self._menu)
        footer = self._some(0.3, self._footer)
        return f"<body {LABEL_ATTRIBUTE}=1>{menu}{blocks}{footer}"


def generate_labelled_pages(count: int, seed: int = 0) -> list[str]:
    """Generate ``count`` labelled pages. The output is deterministic for a given seed."""
    generators = (_PageGenerator(f"{seed}/{index}") for index in range(count))
    return [
        generator.html() if index % 10 else generator.fragment()
        for index, generator in enumerate(generators)
    ]
