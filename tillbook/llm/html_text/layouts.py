"""Synthetic training pages with known main text, in common web layouts.

They cover layouts that are missing from a corpus's own labelled pages. A page identifies its sections with semantic
tags, with classes or not at all, or it identifies only its article. The text is filler because the features do not
depend on the words themselves.
"""

from random import Random

from tillbook.llm.html_text.dom import CUE_WORDS

MAIN_WORD, _OTHER_WORD = "main", "else"

_TAG_BY_CUE = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
# Page-level wrapper elements, some with deliberately misleading cues.
_WRAPPERS = (
    "div",
    "div",
    'div class="page has-sidebar"',
    'form id="page"',
    'div class="content"',
    "main",
    "section",
)


def generate_synthetic_page(seed: int) -> str:
    """Generate a page whose main text consists of :data:`MAIN_WORD`, which appears in no other text."""
    return _PageGenerator(seed).page()


class _PageGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self._naming = self.choice(("tags", "tags", "classes", "classes", "none"))

    def page(self) -> str:
        cue = self.choice(("article", "article", "article", "content", ""))
        article = self._article(cue)
        if cue == "article" and self.random() < 0.2:
            self._naming = "none"
        page_top = self._some(0.7, self._header, self._menu) + self._some(
            0.35, self._notice, self._advert
        )
        after_article = self._some(
            0.35, self._comments, self._sidebar, self._form, self._advert, self._sharing
        )
        main_column = self._wrapped(article + after_article)
        page_body = self._wrapped(
            self._some(0.2, self._sidebar)
            + main_column
            + self._some(0.3, self._sidebar)
        )
        return self._wrapped(
            page_top
            + page_body
            + self._some(0.85, self._footer)
            + self._some(0.2, self._notice)
        )

    def _article(self, cue: str) -> str:
        has_cues = self._naming != "none"
        median_words = self.choice((2, 10, 40, 80) if has_cues else (40, 80))
        blocks = [self._paragraph(MAIN_WORD, median_words)]
        for _ in range(self.choice((0, 1, 3, 6, 10) if has_cues else (3, 6, 10))):
            blocks.append(
                self._paragraph(MAIN_WORD, median_words)
                if self.random() < 0.7
                else self._other_block(median_words)
            )
            if has_cues:
                blocks.append(
                    self._some(
                        0.03,
                        self._advert,
                        self._sidebar,
                        self._form,
                        self._notice,
                        self._hidden,
                    )
                )
        title = self._some(0.85, lambda: f"<h1>{self._words(MAIN_WORD, 6)}</h1>")
        body = "".join(blocks)
        if self.random() < 0.35:
            body = self._part("content", body)
        if has_cues and self.random() < 0.3:
            title = self._part("header", title + self._some(0.5, self._sharing))
        if has_cues:
            body += self._some(
                0.15, self._sharing, self._footer, self._comments, self._menu
            )
        return self._part(
            cue, title + body + self._some(0.15, lambda: self._part("", self._links(4)))
        )

    def _other_block(self, median_words: int) -> str:
        phrases = [self._words(MAIN_WORD, 4) for _ in range(3)]
        return self.choice(
            (
                f"<h2>{phrases[0]}</h2>",
                f"<section><h2>{phrases[0]}</h2>{self._paragraph(MAIN_WORD, median_words) * 2}</section>",
                f"<ul><li>{'<li>'.join(phrases)}</ul>",
                f"<table>{('<tr><td>' + '<td>'.join(phrases)) * 2}</table>",
                f"<blockquote>{self._paragraph(MAIN_WORD, 20)}</blockquote>",
                f"<pre>{self._words(MAIN_WORD, 15)}</pre>",
                f"<figure><figcaption>{phrases[0]}</figcaption></figure>",
                f"<div>{self._words(MAIN_WORD, median_words)}<br>{self._words(MAIN_WORD, median_words)}</div>",
                f'<p>{phrases[0]} <span class="ad">{self._words(_OTHER_WORD, 4)}</span> {phrases[1]}</p>',
            )
        )

    def _header(self) -> str:
        tag = self.choice(("h1", "div", "p"))
        site_name = f"<{tag}>{self._words(_OTHER_WORD, 3)}</{tag}>"
        return self._part(
            "header", site_name + self._some(0.4, self._remark, self._menu)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(1))

    def _footer(self) -> str:
        return self._part(
            "footer", self._remark() + self._some(0.3, self._remark, self._links)
        )

    def _sidebar(self) -> str:
        teaser = self._part("article", f"<h3>{self._link(5)}</h3>{self._remark()}")
        inner_html = self.choice(
            (
                self._links(5),
                self._links(2) + self._remark(),
                self._remark(30),
                teaser * 2,
            )
        )
        return self._part("sidebar", self._some(0.6, self._heading) + inner_html)

    def _notice(self) -> str:
        return self._part("notice", self._remark(20) + self._some(0.5, self._button))

    def _advert(self) -> str:
        return self._part("advert", self._remark() + self._some(0.3, self._link))

    def _sharing(self) -> str:
        return self._part("sharing", self.choice((self._links(1), self._remark(4))))

    def _form(self) -> str:
        return self._part(
            "form", self._some(0.5, self._heading, self._remark) + self._button()
        )

    def _hidden(self) -> str:
        return f"<div hidden>{self._remark(30)}</div>"

    def _comments(self) -> str:
        entry_cue = self.choice(("comments", "article", ""))
        body_cue = self.choice(("content", "", ""))
        entries = (
            self._remark(2) + self._part(body_cue, self._remark(30))
            for _ in range(self.randint(1, 5))
        )
        return self._part(
            "comments",
            self._some(0.6, self._heading)
            + "".join(self._part(entry_cue, e) for e in entries),
        )

    def _part(self, cue: str, inner_html: str) -> str:
        if self._naming == "none" or not cue:
            return f"<div>{inner_html}</div>"
        cue_word = self.choice(CUE_WORDS[cue].split())
        tag = cue_word if cue == "article" else _TAG_BY_CUE.get(cue)
        return (
            f"<{tag}>{inner_html}</{tag}>"
            if tag and self._naming == "tags"
            else f'<div class="{cue_word}">{inner_html}</div>'
        )

    def _wrapped(self, inner_html: str) -> str:
        start_tag = "div" if self._naming == "none" else self.choice(_WRAPPERS)
        return (
            f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
            if self.random() < 0.3
            else inner_html
        )

    def _some(self, probability: float, *builders) -> str:
        return "".join(
            builder()
            for builder in self.sample(builders, len(builders))
            if self.random() < probability
        )

    def _remark(self, median_words: int = 10) -> str:
        return (
            self._paragraph(_OTHER_WORD, median_words)
            if self.random() < 0.6
            else self._words(_OTHER_WORD, median_words)
        )

    def _paragraph(self, word: str, median_words: int) -> str:
        link = f' <a href="/">{self._words(word, 3)}</a>' if self.random() < 0.2 else ""
        return f"<p>{self._words(word, median_words)}{link}</p>"

    def _heading(self) -> str:
        return f"<h3>{self._words(_OTHER_WORD, 2)}</h3>"

    def _button(self) -> str:
        return f"<button>{_OTHER_WORD}</button>"

    def _links(self, median_words: int = 2) -> str:
        links = [self._link(median_words) for _ in range(self.randint(2, 6))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.random() < 0.6
            else " | ".join(links)
        )

    def _link(self, median_words: int = 3) -> str:
        return f'<a href="/">{self._words(_OTHER_WORD, median_words)}</a>'

    def _words(self, word: str, median_words: int) -> str:
        return " ".join(
            [word] * max(1, round(median_words * self.lognormvariate(0, 0.7)))
        )
