"""Generate labelled synthetic training pages by embedding an article in a random layout.

Crawled pages can only be labelled automatically if they use semantic markup. Synthetic layouts
cover the other cases the model must learn: nested divs with descriptive, misleading or meaningless
class names, tables, and boilerplate both inside and around the article. The words are placeholders,
since no feature depends on them.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from random import Random

from flowgauge.llm.pages.dom import LABEL_ATTRIBUTE
from flowgauge.llm.pages.features import NAME_GROUPS


def generate_labelled_page(seed: int) -> str:
    """Generate the HTML of one labelled page. The output is deterministic for a given seed."""
    return _LayoutGenerator(seed).page()


class _LayoutGenerator(Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self._semantic = self.choice([0, 0, 0.5, 1])
        self._named = self.choice([0, 0, 0.6, 0.9, 1, 1])
        self._paragraph_words = self.choice([8, 25, 50, 90])
        self._words_per_stop = self.choice([8, 15, 30, 1000])
        self._clutter = self.choice([0.1, 0.5, 1, 1, 1.4])
        self._is_boxed = self._chance(0.85)
        self._title_tag = self.choice(["h1", "h1", "h1", "h2", None])
        self._beside_article = True

    def page(self) -> str:
        if self._chance(0.06):
            return self._page_of_cells()
        main_column = self._article()
        self._beside_article = not self._is_boxed
        main_column += self._some(0.35, self._related, self._comments, self._prompt)
        header = self._some(0.55, self._banner, self._menu, self._notice, self._advert)
        footer = self._some(0.9, self._footer) + self._some(
            0.15, self._notice, self._advert
        )
        if not self._is_boxed:
            body = header + main_column + self._some(0.4, self._sidebar) + footer
            return f'<body {LABEL_ATTRIBUTE}="1">{self._wrapped(body)}</body>'
        if self._chance(0.5):
            leading_boilerplate = self._some(0.2, self._menu, self._advert)
            main_column = self._box(
                "main", "content", leading_boilerplate + main_column
            )
        columns = self.sample([main_column, self._some(0.55, self._sidebar)], 2)
        columns_html = "".join(columns)
        if self._chance(0.12):
            columns_html = f"<table><tr>{''.join(f'<td>{cell}</td>' for cell in columns)}</tr></table>"
        body = self._wrapped(header + self._wrapped(columns_html) + footer)
        return f'<body {LABEL_ATTRIBUTE}="0">{body}</body>'

    def _page_of_cells(self) -> str:
        """Generate a legacy table layout with the whole article in one cell, split by ``<br>``."""
        text = "".join(self._paragraph("br") for _ in range(1 + self._size(3)))
        sidebars = [
            self.choice([self._links(3), self._sidebar(), ""]) for _ in range(2)
        ]
        row = f'<td>{sidebars[0]}<td {LABEL_ATTRIBUTE}="1">{text}<td>{sidebars[1]}'
        header = self._some(0.4, self._banner, self._menu)
        footer = self._some(0.8, self._footer)
        return f'<body {LABEL_ATTRIBUTE}="0">{header}<table><tr>{row}</table>{footer}</body>'

    def _article(self) -> str:
        title_tag = self._title_tag
        title = f'<{title_tag} {LABEL_ATTRIBUTE}="1">{self._words(2, 12)}</{title_tag}>'
        header = title * bool(title_tag) + self._some(0.25, self._byline)
        if self._chance(0.15):
            header = self._box("header", "banner", header, label=1)
        tag = self.choice(["p"] * 8 + ["div", "br"])
        n_parts = self._size(40 if self._chance(0.1) else 4)
        parts = [
            self._paragraph(tag),
            *(self._passage(tag) for _ in range(n_parts - 1)),
        ]
        if self._chance(0.35):
            container_args = self.choice(["section", "div"]), self.choice(
                [None, None, "content"]
            )
            boundaries = sorted(
                {0, len(parts), *self.choices(range(len(parts)), k=self._size(3))}
            )
            parts = [
                self._box(*container_args, "".join(parts[start:end]))
                for start, end in pairwise(boundaries)
            ]
        for generator in (self._advert, self._prompt, self._related, self._notice):
            parts.insert(self.randint(1, len(parts)), self._some(0.15, generator))
        text = "".join(parts)
        if not self._is_boxed:
            return header + text
        if self._chance(0.35):
            text = self._box("div", "content", text, label=1)
            if self._chance(0.3):
                return header + text
        trailing_boilerplate = self._some(
            0.15, self._comments, self._footer, self._related
        )
        return self._box(
            "article", "content", header + text + trailing_boilerplate, label=1
        )

    def _passage(self, tag: str) -> str:
        if self._chance(0.82):
            return self._paragraph(tag)
        cells = "".join(f"<td>{self._words(1, 4)}</td>" for _ in range(3))
        return self.choice(
            [
                f"<h2>{self._words(1, 8)}</h2>{self._paragraph(tag)}",
                f"<h3>{self._words(1, 8)}</h3>{self._paragraph(tag)}",
                f"<ul>{''.join(f'<li>{self._prose(9)}</li>' for _ in range(self._size(3)))}</ul>",
                f"<blockquote>{self._paragraph(self.choice(['p', 'br']))}</blockquote>",
                f"<pre>{self._words(3, 30)}</pre>",
                f"<table>{f'<tr>{cells}</tr>' * self._size(2)}</table>",
                f"<figure><img><figcaption>{self._prose(8)}</figcaption></figure>",
            ]
        )

    def _paragraph(self, tag: str) -> str:
        text = self._prose(self._paragraph_words)
        if self._chance(0.25):
            inline_html = self.choice([self._link(4), f"<b>{self._words(1, 3)}</b>"])
            text += f" {inline_html} {self._prose(9)}"
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _banner(self) -> str:
        tag = self.choice(["h1", "h1", "div", "p"])
        site_name = f"<{tag}>{self.choice([self._link(3), self._words(1, 4)])}</{tag}>"
        return self._furniture(
            "header", "banner", site_name + self._some(0.4, self._remark, self._menu)
        )

    def _menu(self) -> str:
        return self._furniture("nav", "menu", self._links(2))

    def _notice(self) -> str:
        action = self.choice(["", self._link(2), "<button>x</button>"])
        return self._furniture(
            "div", "notice", self._remark() + action, plain=not action
        )

    def _advert(self) -> str:
        is_link = self._chance(0.4)
        text = self._link(9) if is_link else self._remark()
        return self._furniture("div", "advert", text, plain=not is_link)

    def _prompt(self) -> str:
        if self._chance(0.5):
            return self._furniture("div", "prompt", self._links(1))
        return self._furniture(
            "form", "prompt", f"{self._remark()}<input><button>x</button>"
        )

    def _byline(self) -> str:
        text = f"{self._words(1, 5)} {self._link(2) * self._chance(0.5)}"
        return self._furniture(self.choice(["div", "p"]), "byline", text, plain=True)

    def _related(self) -> str:
        return self._furniture("aside", "related", self._heading() + self._links(8))

    def _sidebar(self) -> str:
        def generate_teaser() -> str:
            return self._box(
                "article", "related", f"<h3>{self._link(7)}</h3>{self._remark()}"
            )

        generate_text = self.choice(
            [self._remark, self._remark, lambda: self._paragraph("p")]
        )
        about_html = self._heading() + "".join(
            generate_text() for _ in range(self._size(2))
        )
        return self._rival(
            "aside",
            "margin",
            about_html + self._some(0.4, self._related, generate_teaser),
        )

    def _comments(self) -> str:
        tag = self.choice(["div", "div", "li", "article", None])
        has_author = self._chance(0.7)
        median_words = self.choice([15, 30, 70])
        author_template = self.choice(
            ["<div>{link} {name}</div>", "<b>{name}</b>", "<h4>{name}</h4>"]
        )

        def generate_comment() -> str:
            author = (
                author_template.format(link=self._link(2), name=self._words(1, 3))
                * has_author
            )
            text = "".join(
                f"<p>{self._prose(median_words)}</p>" for _ in range(self._size(1))
            )
            group = self.choice(["comment", "comment", None])
            return self._box(tag, group, author + text) if tag else text

        thread = self._heading() + "".join(
            generate_comment() for _ in range(self._size(3))
        )
        thread += self._some(0.3, self._prompt)
        return self._rival("section", "comment", thread)

    def _footer(self) -> str:
        text = self._remark() + self._links(2) * self._chance(0.5)
        return self._furniture("footer", "margin", text, plain=self._chance(0.7))

    def _rival(self, tag: str, group: str, inner_html: str) -> str:
        """Wrap article-like boilerplate, naming it descriptively unless a title marks the article."""
        is_unambiguous = (
            self._is_boxed and self._title_tag == "h1" and not self._beside_article
        )
        return self._box(tag, group, inner_html, label=0, named=not is_unambiguous)

    def _furniture(
        self, tag: str, group: str, inner_html: str, plain: bool = False
    ) -> str:
        """Wrap boilerplate, naming it descriptively if it is ``plain`` prose next to article text."""
        return self._box(
            tag, group, inner_html, label=0, named=plain and self._beside_article
        )

    def _box(
        self,
        tag: str,
        group: str | None,
        inner_html: str,
        label: int | None = None,
        named: bool = False,
    ) -> str:
        tag = tag if tag in ("li", "p") or self._chance(self._semantic) else "div"
        use_tag_only = tag not in ("div", "section", "li", "p") and self._chance(0.6)
        is_named = group and not use_tag_only and (named or self._chance(self._named))
        class_name = self.choice(NAME_GROUPS[group].split()) if is_named else "x"
        if is_named and self._chance(0.15):
            class_name += "-" + self.choice(NAME_GROUPS["content"].split())
        label_attr = "" if label is None else f' {LABEL_ATTRIBUTE}="{label}"'
        return f'<{tag} class="{class_name}"{label_attr}>{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        for _ in range(self.choice([0, 0, 1, 2])):
            class_name = self.choice(
                ["x", "x", "x", "content", "main", "has-sidebar", "with-ads"]
            )
            tag = "form" if self._chance(0.04) else "div"
            inner_html = f'<{tag} class="{class_name}">{inner_html}</{tag}>'
        return inner_html

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(1 + self._size(3))]
        items = "".join(f"<li>{link}</li>" for link in links)
        return f"<ul>{items}</ul>" if self._chance(0.6) else " | ".join(links)

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 3)}</h3>" * self._chance(0.6)

    def _remark(self) -> str:
        return self.choice(["{}", "<p>{}</p>"]).format(
            self._prose(self.choice([8, 15, 40]))
        )

    def _prose(self, median_words: int) -> str:
        suffixes = self.choices(
            ["", ",", "."], [self._words_per_stop, 1, 1], k=self._size(median_words)
        )
        return " ".join(
            "x" * self.randint(2, 9) + suffix for suffix in suffixes
        ) + "." * self._chance(0.9)

    def _words(self, min_words: int, max_words: int) -> str:
        words = (
            "x" * self.randint(2, 9) for _ in range(self.randint(min_words, max_words))
        )
        return " ".join(words) + "." * self._chance(0.2)

    def _some(self, probability: float, *generators: Callable[[], str]) -> str:
        shuffled = self.sample(generators, len(generators))
        return "".join(
            generate()
            for generate in shuffled
            if self._chance(probability * self._clutter)
        )

    def _size(self, median: int) -> int:
        return max(round(median * self.lognormvariate(0, 0.8)), 1)

    def _chance(self, probability: float) -> bool:
        return self.random() < probability
