"""Parse an HTML page into blocks of visible text, each with its tag path."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Void elements have no content. Implied elements are optional in HTML, so they carry no signal.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IMPLIED_TAGS = frozenset({"html", "head", "body"})
# Elements whose content isn't body text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles, and class/id tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "menu", "nav"})
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright discussion disqus footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply respond "
    "share sidebar signup social sponsor sponsored subscribe widget".split()
)
# Class/id tokens that distinguish an article header from the site header.
ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
# Classes such as "has-sidebar", "tag-social" and "comments-open" describe an element's
# context, topic or state rather than its role.
_DESCRIPTIVE_CLASS = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|\b[a-z]+[-_](?:open|closed|enabled|free)\b"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMERIC_SUFFIX = re.compile(r"[-_]\d+")
# These references can exceed Python's int conversion limit, and aren't valid characters anyway.
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class TagPath:
    """A chain of block elements from the root to a text block, keyed by tag and classes."""

    tag: str
    parent: "TagPath | None" = None
    in_article: bool = False
    children: dict[tuple, "TagPath"] = field(default_factory=dict)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``names`` holds its classes and id; ``holder`` is its enclosing block."""

    tag: str
    names: str = ""
    parent: "Element | None" = None
    holder: "Element | None" = None
    path: TagPath | None = None
    in_article: bool = False
    is_silent: bool = False
    is_link: bool = False
    is_furniture: bool = False
    holds_landmark: bool = False


@dataclass(slots=True)
class Block:
    """The text between two block boundaries. ``linked`` counts the characters inside links."""

    text: str
    linked: int
    element: Element


def _tokenize_names(names: str) -> set[str]:
    return set(map(str.lower, _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", names))))


def _path_segment(element: Element) -> tuple:
    """Return an element's path key: its tag and class/id names, or its landmark flag if unnamed."""
    return element.tag, _NUMERIC_SUFFIX.sub("", element.names) or element.holds_landmark


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._current = Element("", path=TagPath(""))
        self.blocks, self.elements = [], [self._current]
        self._open_blocks = [self._current]
        self._open_tags = Counter()
        self._parts = []
        self._linked = 0
        self._after_break = False

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(text, min(self._linked, len(text)), self._open_blocks[-1])
            )
        self._parts, self._linked = [], 0

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._current
        role = attributes.get("role")
        names = " ".join(filter(None, map(attributes.get, ("class", "id"))))
        is_main = (
            tag == "main"
            or role == "main"
            or attributes.get("itemprop") == "articleBody"
        )
        name_tokens = _tokenize_names(names) if names else set()
        has_boilerplate_name = bool(name_tokens & BOILERPLATE_WORDS)
        element = self._current = Element(tag, names, parent, self._open_blocks[-1])
        element.in_article = parent.in_article or is_main or tag == "article"
        element.is_link = parent.is_link or "href" in attributes
        # Treat a nested article as a comment on the outer one.
        is_comment = tag == "article" and self._open_tags["article"] > 0
        element.is_furniture = (
            has_boilerplate_name or is_comment or tag in ("form", "header")
        )
        element.is_silent = (
            parent.is_silent
            or tag in NON_TEXT_TAGS
            or tag in BOILERPLATE_TAGS
            or role in BOILERPLATE_ROLES
            or (
                tag == "header"
                and not (parent.in_article or name_tokens & ARTICLE_WORDS)
            )
            or (has_boilerplate_name and tag in ("a", "ins", "span"))
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
        self.elements.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)
        if (is_main or tag == "h1") and not element.is_silent:
            while element and not element.holds_landmark:
                element.holds_landmark, element = True, element.parent
        elif tag in HEADING_TAGS and parent.tag == "header":
            parent.holds_landmark = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in IMPLICIT_CLOSE_RULES.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "br" and not self._current.is_silent:
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        if tag not in VOID_TAGS and tag not in IMPLIED_TAGS:
            self._open(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        is_open = self._open_tags[tag] > 0
        while is_open:
            closed, self._current = self._current, self._current.parent
            if closed is self._open_blocks[-1]:
                self.end_block()
                self._open_blocks.pop()
            self._open_tags[closed.tag] -= 1
            is_open = closed.tag != tag

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; some versions of the base class would raise."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        if not self._current.is_silent:
            self._parts.append(data)
            self._linked += self._current.is_link * len(data.strip())
            self._after_break &= data.isspace()


def parse_blocks(html: str) -> tuple[list[Block], list[TagPath]]:
    """Return the visible, non-boilerplate text blocks and all tag paths, parents first.

    Unclosed and unmatched tags are tolerated. One ``<br>`` becomes a space, and two in a row end
    the block. An element containing the headline or main content is not treated as boilerplate
    just because of its class name or because it is a form.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
    # Terminate any tag or comment left open by a truncated page, so it isn't emitted as text.
    parser.feed("<!-- -->")
    parser.close()
    parser.end_block()
    paths = [parser.elements[0].path]
    for element in parser.elements[1:]:
        is_boilerplate = element.is_furniture and not element.holds_landmark
        element.is_furniture = is_boilerplate or element.parent.is_furniture
        if element.tag in BLOCK_TAGS and not (
            element.is_furniture or element.is_silent
        ):
            parent_path = element.holder.path
            segment = _path_segment(element)
            if segment not in parent_path.children:
                paths.append(TagPath(element.tag, parent_path, element.in_article))
                parent_path.children[segment] = paths[-1]
            element.path = parent_path.children[segment]
    return [block for block in parser.blocks if block.element.path], paths
