"""Parse an HTML page into text blocks and element subtrees, each of which spans a range of those blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import batched
from typing import NamedTuple

import xxhash

# HTML tags grouped by layout role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "address aside center details dialog div fieldset footer form header menu nav search".split()
)
_BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "article blockquote caption dd dl dt figcaption figure hgroup legend li main ol p pre section summary"
        " table tbody td tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist label noscript object select svg template video".split()
)
_RAW_TEXT_TAG_PATTERN = "iframe|noembed|noframes|script|style|textarea|title"
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr", "caption"},
    **dict.fromkeys(
        ("tbody", "tfoot"), {"td", "th", "tr", "caption", "thead", "tbody"}
    ),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate rather than main content.
_ASIDE_TAGS = frozenset("aside dialog footer menu nav search".split())
_ASIDE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertisements adverts publicidad publicite sponsored werbung".split()
)
_COMMENT_WORDS = frozenset(
    "comentario comentarios comment commentaire commentaires commentlist comments disqus kommentare replies reply"
    " respond".split()
)
_ASIDE_WORDS = (
    _ADVERT_WORDS
    | _COMMENT_WORDS
    | frozenset(
        "advertising banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu modal nav navbar navigation"
        " newsletter notice pager pagination popup promo related share sharing sidebar signup social sponsor subscribe"
        " toolbar widget".split()
    )
)
# Blogs add an article's topics as CSS classes, so "tag-cookies" must not be mistaken for a cookie notice.
_TOPIC_CLASS = re.compile(r"(?<!\S)(?:category|tag)-\S*")
# A nested article is treated as a comment once the outer article has this many paragraphs of its own.
_MIN_ARTICLE_PARAGRAPHS = 2
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Matches a comment, raw text element, tag or declaration. Any of them may be unterminated at the end of the input.
_MARKUP = re.compile(
    rf"""<(?: !(?=--) .*? (?:-->|\Z)
        | ({_RAW_TEXT_TAG_PATTERN}) (?=[\s>]) [^>]*+ (?<!/) .*? (?:</\1\b[^>]*+>?|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >?
        | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile(
    r"\b(?:class|hidden|id|itemprop|label|role|style)\b", re.IGNORECASE
)


class ElementFlags(NamedTuple):
    """Flags derived from an element's start tag.

    ``aside`` marks boilerplate by tag or ARIA role. ``suspect`` marks weaker signals, such as a class name or a form.
    """

    classes: str = ""
    hides: bool = False
    aside: bool = False
    suspect: bool = False
    header: bool = False
    declared_main: bool = False

    @classmethod
    def of(cls, tag: str, attributes: str) -> ElementFlags:
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        names = f"{_TOPIC_CLASS.sub('', attrs.get('class', ''))} {attrs.get('id', '')} {attrs.get('itemprop', '')}"
        words = {
            word.lower().rstrip("0123456789") for word in _NAME_WORD.findall(names)
        }
        words.add(attrs.get("aria-label", "").lower())
        has_aside_keyword = tag not in HEADING_TAGS and not words.isdisjoint(
            _ASIDE_WORDS
        )
        semantic_roles = {tag, attrs.get("role"), attrs.get("itemprop")}
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        )
        return cls(
            classes=attrs.get("class", ""),
            hides=is_hidden
            or (tag not in _BLOCK_TAGS and not words.isdisjoint(_ADVERT_WORDS)),
            aside=tag in _ASIDE_TAGS or attrs.get("role") in _ASIDE_ROLES,
            suspect=tag == "form"
            or has_aside_keyword
            or attrs.get("aria-hidden") == "true",
            header=tag == "header" or "header" in words,
            declared_main=not semantic_roles.isdisjoint(
                ("article", "articleBody", "main")
            ),
        )


@dataclass(eq=False)
class Subtree:
    """An element spanning the text blocks from ``start`` (inclusive) to ``stop`` (exclusive).

    ``digest`` covers tags and text but not attributes, so a menu hashes the same whichever item is active.
    """

    tag: str
    marks: ElementFlags = ElementFlags()
    parent: Subtree | None = None
    start: int = 0
    stop: int = 0
    n_links: int = 0
    digest: int = 0
    parts: list[str] = field(default_factory=list)


def outlines(pages: Iterable[str | None], hosts: Iterable[str]) -> Iterator[Outline]:
    """Lazily parse each page into an outline. Element flags are cached because pages share most start tags."""
    get_flags = lru_cache(4_096)(ElementFlags.of)
    return (Outline(html or "", host, get_flags) for html, host in zip(pages, hosts))


class Outline:
    """A page's text ``blocks``, their link text lengths (``linked``) and their enclosing elements (``holders``).

    ``subtrees`` are listed in post-order, with digests seeded by the host. Like a browser, the parser tolerates
    missing end tags and ignores unmatched ones.
    """

    def __init__(
        self, html: str, host: str, get_flags: Callable[[str, str], ElementFlags]
    ):
        self.blocks: list[str] = []
        self.linked: list[int] = []
        self.holders: list[Subtree] = []
        self.subtrees: list[Subtree] = []
        self.root = self._current = Subtree("body")
        self._seed = xxhash.xxh3_64_intdigest(host.encode())
        self._open: list[tuple[str, bool]] = []
        self._n_open: dict[str, int] = defaultdict(int)
        self._n_hiding = self._n_linked = self._n_paragraphs = 0
        self._text: list[str] = []

        tokens = [None] * _MARKUP.groups + _MARKUP.split(html.removeprefix("\ufeff"))
        for _, closing_slash, tag, attributes, text in batched(
            tokens, _MARKUP.groups + 1
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                relevant_attrs = (
                    attributes
                    if attributes and _RELEVANT_ATTRIBUTE.search(attributes)
                    else ""
                )
                self._start(
                    tag := tag.lower(),
                    get_flags(tag, relevant_attrs),
                    attributes.endswith("/"),
                )
            if text and not self._n_hiding:
                self._text.append(unescape(text))
                self._n_linked += len(text) if self._n_open["a"] else 0
        while self._open:
            self._pop()
        self._end_block()
        self.root.stop = len(self.blocks)

    def _start(self, tag: str, flags: ElementFlags, is_self_closing: bool) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
            while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._current.tag)
            self._end_block()
            if flags.header and not (self._n_open["article"] or self._n_open["main"]):
                flags = flags._replace(suspect=True)
            if tag == "article" and not self._n_open["article"]:
                self._n_paragraphs = 0
            elif tag == "article" and self._n_paragraphs >= _MIN_ARTICLE_PARAGRAPHS:
                flags = flags._replace(suspect=True)
            self._n_paragraphs += (
                tag == "p"
                and self._n_open["article"] == 1
                and not self._n_open["header"]
            )
            self._current = Subtree(tag, flags, self._current, len(self.blocks))
        elif tag == "a":
            self._end("a")
            self._current.n_links += 1
        elif tag in _VOID_TAGS or tag in _DOCUMENT_TAGS or is_self_closing:
            if tag in ("br", "hr"):
                self._end_block()
            return
        self._open.append((tag, flags.hides))
        self._n_open[tag] += 1
        self._n_hiding += flags.hides

    def _end(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._pop() != tag:
                pass
        elif tag in HEADING_TAGS and self._current.tag in HEADING_TAGS:
            self._end(self._current.tag)

    def _pop(self) -> str:
        tag, is_hidden = self._open.pop()
        self._n_open[tag] -= 1
        self._n_hiding -= is_hidden
        if tag in _BLOCK_TAGS:
            self._end_block()
            subtree, self._current = self._current, self._current.parent
            subtree.stop = len(self.blocks)
            if subtree.parts:
                subtree.digest = (
                    xxhash.xxh3_64_intdigest(
                        "\n".join([tag, *subtree.parts]).encode(), self._seed
                    )
                    - 2**63
                )
                self._current.parts.append(f"\t{subtree.digest}")
                self._current.n_links += subtree.n_links
                self.subtrees.append(subtree)
        return tag

    def _end_block(self) -> None:
        if not self._text:
            return
        if block := " ".join("".join(self._text).split()):
            self.blocks.append(block)
            self.linked.append(min(self._n_linked, len(block)))
            self.holders.append(self._current)
            self._current.parts.append(block)
        self._text, self._n_linked = [], 0
