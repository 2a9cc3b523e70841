"""Lenient HTML parser that builds a tree of blocks annotated with article and boilerplate hints from the markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist embed iframe input label link meta noembed noframes noscript object script select "
    "style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Maps a start tag to (open tags it implicitly closes, scope tags that prevent this if opened more recently).
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
}

# ARIA roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright disqus foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply respond share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

# A class starting with one of these words, such as `has-sidebar`, is a modifier and does not identify the element.
MODIFIER_WORDS = frozenset("category has is no not tag with without".split())

# These words mark a header as part of the article, as in `entry-header`.
ARTICLE_WORDS = frozenset("article entry post story".split())


@dataclass(eq=False)
class Node:
    """A block element, or a run of text between block boundaries. The counts cover its whole subtree."""

    tag: str
    parent: Node | None
    style_class: str = ""
    text: str = ""
    is_furniture: bool = False
    is_article: bool = False
    in_article: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 1
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def parse_blocks(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first. The caller must aggregate the counts of element nodes."""
    parser = _BlockParser()
    # Python refuses to parse integers with thousands of digits, and such references are not valid code points anyway.
    parser.feed(re.sub(r"&#[0-9]{100,};?", "\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    parser.end_run()
    return parser.nodes


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    is_silent: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", None)]
        self._stack = [_OpenElement("body", self.nodes[0], False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._link_chars = self._links = 0

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        is_block = (
            tag not in INLINE_TAGS
            and tag not in IGNORED_TAGS
            and self._depth(IGNORED_TAGS) == 0
        )
        tags_to_close, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        if self._depth(tags_to_close) > self._depth(scope_tags):
            self._close(self._depth(tags_to_close))
        if is_block:
            if tag != "br" and self._stack[-1].block.tag in ("p", *HEADINGS):
                self._close(self._depth([self._stack[-1].block.tag]))
            self.end_run()
        if tag not in VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs}, is_block)

    def handle_endtag(self, tag):
        if depth := self._depth(HEADINGS if tag in HEADINGS else [tag]):
            self._close(depth)
        elif tag in ("p", "br"):
            self.end_run()

    def handle_data(self, data):
        if not self._stack[-1].is_silent:
            self._run.append(data)
            self._link_chars += len(" ".join(data.split())) if self._depth(["a"]) else 0

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a text node."""
        if text := " ".join("".join(self._run).split()):
            counts = {
                "chars": len(text),
                "link_chars": self._link_chars,
                "tags": self._links,
                "links": self._links,
            }
            self.nodes.append(Node(TEXT, self._stack[-1].block, text=text, **counts))
        self._run, self._link_chars, self._links = [], 0, min(1, self._depth(["a"]))

    def _depth(self, tags) -> int:
        """Return the stack index of the innermost open element matching any of `tags`, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _open(self, tag: str, attributes: dict[str, str], is_block: bool) -> None:
        _, block, skip_text = self._stack[-1]
        # A nested article is a comment on the outer article or a teaser for another one.
        is_nested_article = tag == "article" and self._depth([tag]) > 0
        is_boilerplate = is_nested_article or _is_boilerplate(
            tag, attributes, block.in_article
        )
        if is_block:
            is_article = tag in ("article", "main") or not {
                "main",
                "article",
                "articleBody",
            }.isdisjoint((attributes.get("role"), attributes.get("itemprop")))
            block = Node(
                tag, block, attributes.get("class", ""), "", is_boilerplate, is_article
            )
            block.in_article = is_article or block.parent.in_article
            self.nodes.append(block)
        elif tag == "a":
            self._links += 1
        elif is_boilerplate and not self._depth(["pre", "code"]):
            skip_text = True
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag, block, skip_text or tag in IGNORED_TAGS or _is_hidden(attributes)
            )
        )

    def _close(self, depth: int) -> None:
        if self._stack[-1].block is not self._stack[depth - 1].block:
            self.end_run()
        while len(self._stack) > depth:
            tag = self._stack.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").lower().replace(" ", "")
    is_hidden_by_css = "display:none" in style or "visibility:hidden" in style
    return (
        is_hidden_by_css
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Return whether the markup indicates boilerplate such as a menu, ad or comment. Article headers are exempt."""
    markers = {tag} & {*BOILERPLATE_TAGS, "form"} | {
        attributes.get("role")
    } & BOILERPLATE_ROLES
    labels = attributes.get("class", "").split()
    # The id of a heading or section is usually a slug of its title, which may contain any word.
    if tag not in HEADINGS and attributes.get("id", "").count("-") < 3:
        labels.append(attributes.get("id", ""))
    for label in labels:
        words = [
            word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", label)
        ]
        if words and words[0] not in MODIFIER_WORDS and "with" not in words:
            markers |= BOILERPLATE_WORDS.intersection(words)
            in_article |= not ARTICLE_WORDS.isdisjoint(words)
    return bool(markers - {"header"} if in_article else markers)
