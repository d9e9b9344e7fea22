"""Parse an HTML page into text blocks and their roles.

A role is the DOM path of block-level elements leading to a tag, including each element's class. It
distinguishes identical tags that serve different purposes and is stable across the pages of a site.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

# Tags grouped by their HTML parsing and rendering rules.
_UNRENDERED_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|template|iframe|noembed|noframes"
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i ins kbd label mark math nobr picture q rp rt "
    "ruby s samp select small span strike strong sub sup svg time tt u var".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr",),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
}
# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_MAX_DEPTH = 256

_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | ({_UNRENDERED_TAGS_PATTERN})(?=[\s>/]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-cookies" describe an element's state or topic, not its type.
_MODIFIER = re.compile(
    r"(?<!\S)(?:has|with|without|no|is|layout|category|tag|topic)[-_]\S*"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SERIAL_NUMBER = re.compile(r"(?<![^-_])\d+(?![^-_])")
_OVERLONG_REFERENCE = re.compile(r"&#\d{32,};?")


@dataclass(eq=False)
class Role:
    """The elements of a page that share a DOM path.

    Attributes:
        name: The first class, falling back to the id, with serial numbers removed; empty if there is none.
        is_furniture: Whether the markup identifies the elements as boilerplate, such as a menu or an ad.
        position: The number of text blocks before the first occurrence.
    """

    token: int
    parent: Role | None
    tag: str
    name: str
    is_furniture: bool
    position: int
    count: int = 0


@dataclass(eq=False)
class Block:
    """A run of text between block boundaries; ``plain`` is its non-link character count."""

    token: int
    role: Role
    text: str
    plain: int


class Page:
    """A parsed page: ``roles`` (parents first) and ``blocks`` (in document order). Like a browser, accepts any input."""

    def __init__(self, html: str) -> None:
        self.root = Role(0, None, "body", "", False, 0, 1)
        self.roles, self.blocks = {0: self.root}, []
        self._open = [("body", self.root, False)]
        self._depths: dict[str, list[int]] = {}
        self._texts = []
        self._linked = 0
        self._in_link = False

        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        is_hidden = self._open[-1][2]
        if not is_hidden:
            self._texts.append(
                unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text
            )
            self._linked += len(self._texts[-1]) if self._in_link else 0

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            role = self._open[-1][1]
            self.blocks.append(
                Block(
                    _hash_token(text, role),
                    role,
                    text,
                    max(len(text) - self._linked, 0),
                )
            )
        self._texts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._end_block()
        elif not (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or attributes.endswith(("/", "/ "))
            and tag in _INLINE_TAGS
        ):
            self._open_element(tag, attributes)

    def _open_element(self, tag: str, attributes: str) -> None:
        name, has_boilerplate_word, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", False, False)
        )
        # Ignore boilerplate keywords on headings and highlighted code, whose ids and classes derive from their content.
        is_content = (
            tag in HEADING_TAGS or self._depths.get("pre") or self._depths.get("code")
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS or has_boilerplate_word and not is_content
        )
        if (
            tag in _INLINE_TAGS
            or self._depths.get("math")
            or self._depths.get("svg")
            or self._depths.get("select")
        ):
            _, role, is_parent_hidden = self._open[-1]
            is_hidden |= is_boilerplate
        else:
            self._end_block()
            self._end("p")
            while tag in _CLOSED_BY.get(self._open[-1][1].tag, ()):
                self._end(self._open[-1][1].tag)
            _, parent, is_parent_hidden = self._open[-1]
            role = (
                self._role(parent, tag, name, is_boilerplate)
                if len(self._open) < _MAX_DEPTH
                else parent
            )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, role, is_parent_hidden or is_hidden))

    def _role(self, parent: Role, tag: str, name: str, is_boilerplate: bool) -> Role:
        token = _hash_token(f" <{tag} {name} {is_boilerplate}", parent)
        if token not in self.roles:
            self.roles[token] = Role(
                token, parent, tag, name, is_boilerplate, len(self.blocks)
            )
        self.roles[token].count += 1
        return self.roles[token]

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants, unless an inline tag would close a block element."""
        if tag == "a":
            self._in_link = False
        elif depths := self._depths.get(tag):
            depth = depths[-1]
            if tag in _INLINE_TAGS and self._open[depth][1] is not self._open[-1][1]:
                return
            if self._open[depth - 1][1] is not self._open[-1][1] or depth >= _MAX_DEPTH:
                self._end_block()
            while len(self._open) > depth:
                self._depths[self._open.pop()[0]].pop()


def _hash_token(text: str, parent: Role) -> int:
    return xxh3_64_intdigest(text, parent.token) >> 1


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's name without serial numbers, whether it has a boilerplate keyword, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    has_boilerplate_word = not _BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, _NAME_WORD.findall(_MODIFIER.sub("", names)))
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return (
        _SERIAL_NUMBER.sub("", "".join(names.split()[:1])),
        has_boilerplate_word,
        is_hidden,
    )
