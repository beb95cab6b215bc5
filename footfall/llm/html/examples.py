"""Build training examples without manual labelling.

Pages with semantic markup are weakly labelled from that markup. To also cover layouts missing from the sample and pages
without semantic markup, synthetic pages with known labels are generated from the sample's words in random layouts.
"""

import html
import random
from dataclasses import dataclass
from typing import TypeVar

from footfall.llm.html.blocks import Block, Element, parse_blocks


@dataclass(frozen=True)
class PageSection:
    """A type of page section, with the tags and class name tokens that commonly identify it."""

    tags: str
    names: str


ARTICLE = PageSection("article main", "article content entry main post story")
MENU = PageSection(
    "nav",
    "breadcrumb breadcrumbs menu nav navbar navigation pager pagination share social tags toolbar",
)
HEADER = PageSection("header", "banner header masthead topbar")
FOOTER = PageSection("footer", "colophon contentinfo copyright foot footer legal")
SIDEBAR = PageSection(
    "aside",
    "aside complementary popular rail recommended related side sidebar trending widget",
)
NOTICE = PageSection(
    "dialog",
    "alert consent cookie cookies dialog disclaimer gdpr hidden modal notice notification popup",
)
ADVERT = PageSection(
    "", "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored"
)
FORM = PageSection("form button", "form login newsletter search signup subscribe")
COMMENTS = PageSection(
    "", "comment comments discussion disqus replies reply respond responses"
)

_BOILERPLATE_SECTIONS = (MENU, HEADER, FOOTER, SIDEBAR, NOTICE, ADVERT, FORM, COMMENTS)
_PAGE_WRAPPERS = (
    PageSection("form", "form"),
    PageSection("", "ads header menu nav sidebar"),
)

# Class name tokens that do not identify a section, and typical boilerplate phrases.
_NEUTRAL_NAMES = """area block body box col container grid inner item layout left list page right row site text wrap
wrapper""".split()
_BOILERPLATE_PHRASES = (
    "© All rights reserved.",
    "Privacy policy and terms of use",
    "We use cookies. Accept cookies",
    "Subscribe to our newsletter",
    "Advertisement",
    "Sponsored",
    "Share this",
    "Read more",
    "Related articles",
    "Leave a comment",
    "Reply",
    "Sign in",
)
_MAIN_TEXT_MARKER = "\ue000"

Example = tuple[list[Block], list[bool]]
Option = TypeVar("Option")


def _section_tokens(*sections: PageSection) -> frozenset[str]:
    tags = {tag for section in sections for tag in section.tags.split()}
    return frozenset(
        tags | {f".{name}" for section in sections for name in section.names.split()}
    )


_ARTICLE_TOKENS = _section_tokens(ARTICLE)
_HEADER_TOKENS = _section_tokens(HEADER)
_BOILERPLATE_TOKENS = _section_tokens(*_BOILERPLATE_SECTIONS)


def build_weakly_labelled_examples(pages: list[list[Block]]) -> list[Example]:
    """Build examples from pages with main text in an ``<article>``, labelling each block by its ancestor elements."""
    article_pages = (
        blocks
        for blocks in pages
        if any("article" in block.element.path for block in blocks)
    )
    examples = (
        (blocks, [_is_in_article(block.element) for block in blocks])
        for blocks in article_pages
    )
    return [(blocks, labels) for blocks, labels in examples if any(labels)]


def _is_in_article(element: Element) -> bool:
    """Check that an element is inside an article and outside any boilerplate. Headlines may be inside a header."""
    boilerplate = element.path & _BOILERPLATE_TOKENS
    return "article" in element.path and not (
        boilerplate - _HEADER_TOKENS if element.path & {"h1", "h2"} else boilerplate
    )


def generate_synthetic_examples(
    words: list[str], n_pages: int, seed: int
) -> list[Example]:
    """Generate labelled pages with random layouts, filled with spans sampled from ``words``."""
    generator = _PageGenerator(
        words or " ".join(_BOILERPLATE_PHRASES).split(), random.Random(seed)
    )
    examples = []
    for _ in range(n_pages):
        blocks = parse_blocks(generator.page())
        examples.append((blocks, [_MAIN_TEXT_MARKER in block.text for block in blocks]))
        for block in blocks:
            block.text = block.text.replace(_MAIN_TEXT_MARKER, "")
    return examples


class _PageGenerator:
    """Generates pages with sections identified by tags, class names or neither. Main text has a sentinel character."""

    def __init__(self, words: list[str], rng: random.Random):
        self._words = words
        self._random = rng
        self._marking = "tags"

    def page(self) -> str:
        self._marking = self._pick("tags", "names", "none")
        if self._chance(0.06):
            return self._pick(self._article(), self._passage("p"), self._main_text(12))
        if self._marking != "none" and self._chance(0.05):
            return "".join(
                self._part(section)
                for section in self._random.sample(
                    _BOILERPLATE_SECTIONS, self._pick(1, 2, 3)
                )
            )
        top = self._some(0.45, HEADER, MENU, MENU, NOTICE, ADVERT)
        bottom = [
            *self._some(0.15, FORM, NOTICE, ADVERT),
            *self._some(0.8, FOOTER),
            *self._some(0.1, NOTICE),
        ]
        main_column = [
            *self._some(0.15, MENU, ADVERT),
            self._article(),
            *self._some(0.3, COMMENTS, SIDEBAR),
        ]
        columns = [
            self._wrapped("".join(main_column), may_be_main=True),
            *self._some(0.3, SIDEBAR, SIDEBAR, MENU),
        ]
        self._random.shuffle(columns)
        if self._chance(0.1):
            middle = f"<table>{'<tbody>' * self._chance(0.5)}<tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        else:
            middle = self._wrapped("".join(columns), may_be_main=True)
        page = self._wrapped("".join([*top, middle, *bottom]))
        # Some sites wrap the whole page in a form, or in a class such as "sidebar-left".
        return (
            self._marked(self._pick(*_PAGE_WRAPPERS), page)
            if self._chance(0.1)
            else page
        )

    def _article(self) -> str:
        tag = "p" if self._chance(0.85) else "div"
        is_semantic = self._marking != "none"
        body = [
            self._passage(tag) for _ in range(1 + int(self._random.expovariate(1 / 6)))
        ]
        for boilerplate in self._some(
            0.12, *([ADVERT, SIDEBAR, MENU, FORM, NOTICE] if is_semantic else [MENU])
        ):
            body.insert(self._random.randint(0, len(body)), boilerplate)
        heading_tag = self._pick("h1", "h1", "h1", "h2")
        headline = (
            f"<{heading_tag}>{self._main_text(8)}</{heading_tag}>" * self._chance(0.8)
        )
        if is_semantic:
            # In an article with semantic markup, even a line that looks like boilerplate is main text.
            hard_positives = [
                f"<p>{_MAIN_TEXT_MARKER}{self._pick(*_BOILERPLATE_PHRASES)}</p>"
            ] * self._chance(0.2)
            body += [*hard_positives, *self._some(0.12, FOOTER, COMMENTS)]
            headline = self._marked(HEADER, headline) if self._chance(0.2) else headline
        content = headline + self._wrapped("".join(body))
        return content if self._chance(0.1) else self._marked(ARTICLE, content)

    def _passage(self, default_tag: str) -> str:
        tag = (
            default_tag
            if self._chance(0.82)
            else self._pick("h2", "h2", "h3", "blockquote", "pre", "ul", "ol", "table")
        )
        if tag in ("ul", "ol"):
            content = "".join(f"<li>{self._main_text(8)}" for _ in self._few())
        elif tag == "table":
            first_cell = self._pick("<th>", "<td>")
            content = "".join(
                f"<tr>{first_cell}{self._main_text(2)}<td>{self._main_text(3)}"
                for _ in self._few()
            )
        elif tag == "blockquote" and self._chance(0.5):
            content = f"<p>{self._main_text(20)}</p>"
        else:
            emphasis = self._pick(
                "<b>", "<em>", "<font>", "<span>", "<strong>"
            ) * self._chance(0.15)
            content = emphasis + self._main_text(
                5 if tag in ("h2", "h3") else self._pick(2, 30, 30, 30, 30, 30)
            )
            content += (
                f" <a href=x>{self._text(2)}</a> {self._text(10)}" * self._chance(0.2)
            )
        return f"<{tag}>{content}</{tag}>"

    def _part(self, section: PageSection) -> str:
        lines = "".join(
            self._line(self._pick(12, 12, 30))
            for _ in range(self._random.randint(1, 2))
        )
        if section is MENU:
            content = self._links()
        elif section is COMMENTS:
            content = self._line(2) * self._chance(0.6) + self._remarks()
        elif section is FORM:
            content = f"{lines}<label>{self._text(2)}</label><input><button>{self._text(1)}</button>"
        elif section in (NOTICE, ADVERT):
            content = self._pick(
                lines, self._text(12), f"{lines}<a href=x>{self._text(2)}</a>"
            )
        else:
            content = self._pick(
                lines,
                self._text(12),
                self._pick("", lines, self._line(2)) + self._links(),
            )
        return self._marked(section, content)

    def _remarks(self) -> str:
        """Generate user comments that share one template: author above the text, author inline, or text only."""
        author_above = self._pick(
            "<div>{}</div><p>{}</p>",
            "<a href=x>{}</a><p>{}</p>",
            "<span>{}</span><div>{}</div>",
        )
        template = self._pick(
            author_above,
            author_above,
            author_above,
            "<p><b>{}</b> {}</p>",
            "<p>{1}</p>",
        )
        template += "<a href=x>Reply</a>" * self._chance(0.3)
        comments = [template.format(self._text(2), self._text(25)) for _ in self._few()]
        if self._chance(0.2):
            return f"<ol><li>{'</li><li>'.join(comments)}</li></ol>"
        section = self._pick(COMMENTS, COMMENTS, ARTICLE)
        return "".join(self._marked(section, comment) for comment in comments)

    def _marked(self, section: PageSection, content: str) -> str:
        if self._marking == "none":
            return f'<div class="{self._pick(*_NEUTRAL_NAMES) * self._chance(0.3)}">{content}</div>'
        use_semantic_tag = (
            self._marking == "tags" and section.tags and self._chance(0.85)
        )
        tag = (
            self._pick(*section.tags.split())
            if use_semantic_tag
            else self._pick("div", "div", "section")
        )
        names = [self._pick(*section.names.split())] * (
            not use_semantic_tag or self._chance(0.2)
        )
        names += [self._pick(*_NEUTRAL_NAMES, *ARTICLE.names.split())] * self._chance(
            0.3
        )
        return f'<{tag} class="{"-".join(names)}">{content}</{tag}>'

    def _wrapped(self, content: str, may_be_main: bool = False) -> str:
        if may_be_main and self._chance(0.2):
            return self._marked(PageSection("main", "content main"), content)
        if self._chance(0.02):
            return f"<table><tr><td>{content}</td></tr></table>"
        while self._chance(0.3):
            tag = self._pick("div", "div", "section")
            content = f'<{tag} class="{self._pick(*_NEUTRAL_NAMES) * self._chance(0.6)}">{content}</{tag}>'
        return content

    def _some(self, probability: float, *sections: PageSection) -> list[str]:
        return [
            self._part(section)
            for section in self._random.sample(sections, len(sections))
            if self._chance(probability)
        ]

    def _links(self) -> str:
        typical_words = self._pick(1, 1, 6)
        links = [f"<a href=x>{self._text(typical_words)}</a>" for _ in self._few()]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _line(self, typical_words: int) -> str:
        tag = (
            self._pick("p", "p", "div")
            if typical_words > 2
            else self._pick("h1", "h2", "h3", "h4", "div", "p")
        )
        phrase = self._pick(*_BOILERPLATE_PHRASES) * self._chance(0.3)
        return f"<{tag}>{phrase} {self._text(typical_words) * (not phrase or self._chance(0.5))}</{tag}>"

    def _main_text(self, typical_words: int) -> str:
        return _MAIN_TEXT_MARKER + self._text(typical_words)

    def _text(self, typical_words: int) -> str:
        n_words = max(
            1,
            round(
                typical_words
                * self._random.lognormvariate(0, 0.5 if typical_words < 20 else 1)
            ),
        )
        start = self._random.randrange(len(self._words))
        text = " ".join(
            self._words[(start + offset) % len(self._words)]
            for offset in range(n_words)
        ).rstrip(".")
        return html.escape(
            text + "." * self._chance(0.85 if typical_words > 8 else 0.25) or "."
        )

    def _few(self) -> range:
        return range(self._random.randint(1, 6))

    def _pick(self, *options: Option) -> Option:
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
