"""Tokenise HTML into tag and text tokens, each distinguished by its DOM path."""

import html
import re
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import xxhash

# Tag names grouped by their role in a page.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(
    "#document html body main article section div center form td".split()
)
_PARAGRAPHS = HEADINGS | {
    "p",
    "pre",
    "dt",
    "dd",
    "li",
    "td",
    "th",
    "caption",
    "figcaption",
}
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select noscript template svg iframe".split()
)
_BLOCK_TAGS = (
    CONTAINERS
    | _PARAGRAPHS
    | frozenset(
        """head nav menu header footer aside dialog address blockquote details summary dl ol ul figure
    fieldset table thead tbody tfoot tr hr""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu
    breadcrumb breadcrumbs masthead footer contentinfo sidebar complementary widget related share
    social cookie cookies consent notice newsletter subscribe signup login popup modal pagination
    comment comments replies""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <[!?][^>]*>?
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | ((?:[^<]+|<(?![!?]|/?[a-z]))++)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LABEL_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?:=|\s*$)|display:\s*none|aria-hidden=["']?true""", re.IGNORECASE
)

# Python rejects integers with thousands of digits. Eight digits already exceed any code point.
_OVERLONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Maximum nesting depth. As in browsers, deeper elements become siblings.
_MAX_DEPTH = 256

ROOT_TOKEN = 0


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. Its opening tag has token id `path`, and its closing tag `path + 1`."""

    name: str
    path: int
    parent: "Element | None"
    is_furniture: bool = False

    def lineage(self) -> list["Element"]:
        """Return this element and its ancestors, innermost first."""
        ancestors = [self]
        while ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent)
        return ancestors

    def block(self) -> "Element":
        """Return this element if it is block-level, or else its nearest block-level ancestor."""
        element = self
        while element.name not in _BLOCK_TAGS:
            element = element.parent
        return element


class Token(NamedTuple):
    """An element's tag, or one of its direct text nodes with character references still encoded."""

    id: int
    element: Element
    text: str | None = None

    @property
    def ends_block(self) -> bool:
        """Whether this token is a boundary between text blocks."""
        return self.text is None and self.element.name in _BLOCK_TAGS


def tokenise(page: str) -> list[Token]:
    """Tokenise any string as HTML. Skip scripts, styles and comments, and add missing end tags."""
    stack = [Element("#document", ROOT_TOKEN, None)]
    tokens = [Token(ROOT_TOKEN, stack[0])]

    def close_element(element: Element) -> None:
        while stack:
            closed = stack.pop()
            tokens.append(Token(closed.path + 1, closed))
            if closed is element:
                return

    previous_name = ""
    for _, slash, name, attributes, text in _MARKUP_PATTERN.findall(page):
        name = name.lower()
        # Treat two consecutive <br> tags as a block boundary, like <hr>.
        name = "hr" if name == previous_name == "br" else name
        previous_name = previous_name if text.isspace() else name
        if text or name == "br":
            text = text or " "
            tokens.append(
                Token(_hash(text.strip(), stack[-1].path + 1), stack[-1], text)
            )
        elif slash:
            if open_element := next(
                (el for el in reversed(stack) if el.name == name), None
            ):
                close_element(open_element)
        elif name:
            if name in _BLOCK_TAGS:
                to_close = _IMPLIED_END_TAGS.get(name, ())
                while (block := stack[-1].block()).name in (
                    "p",
                    "head",
                ) or block.name in to_close:
                    close_element(block)
            if len(stack) >= _MAX_DEPTH:
                close_element(stack[-1])
            label, is_boilerplate = _parse_labels(attributes)
            path = _hash(name + label, stack[-1].path)
            stack.append(
                Element(
                    name, path, stack[-1], is_boilerplate or name in _BOILERPLATE_TAGS
                )
            )
            tokens.append(Token(path, stack[-1]))
            if name in _VOID_TAGS or (name == "svg" and attributes.endswith("/")):
                close_element(stack[-1])
    close_element(stack[0])
    return tokens


def normalize_text(text: str) -> str:
    """Decode character references and collapse whitespace to single spaces."""
    return " ".join(html.unescape(_OVERLONG_NUMBER.sub(r"&#\1", text)).split())


def _hash(text: str, seed: int) -> int:
    """Hash text to an even integer that fits in a signed long."""
    return xxhash.xxh64_intdigest(text.encode(), seed) >> 2 << 1


@lru_cache(4096)
def _parse_labels(attributes: str) -> tuple[str, bool]:
    """Return a label built from class, id and role without digits, and a boilerplate flag."""
    words = re.findall("[a-z]+", " ".join(_LABEL_PATTERN.findall(attributes)).lower())
    is_boilerplate = not _BOILERPLATE_KEYWORDS.isdisjoint(words) or bool(
        _HIDDEN_PATTERN.search(attributes)
    )
    return ".".join(["", *words]), is_boilerplate
