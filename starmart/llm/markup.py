"""Tokenize HTML and parse it into a tree of blocks.

Inline markup is flattened into the surrounding text, and optional end tags are inferred. A single
line break counts as whitespace, and two consecutive ones end a block. Scripts, styles, comments and
form controls are dropped. Nesting depth is unlimited.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

TEXT = "#text"

# HTML elements grouped by role, such as body text or page layout.
FLOW_TAGS = frozenset(
    "address blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
_LAYOUT_TAGS = frozenset(
    "article center details div fieldset hgroup main section summary".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = FLOW_TAGS | TABLE_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label object select svg video".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_IGNORED_TAGS = _VOID_TAGS | {"html", "head", "body"}

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}
_TAGS_CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sharing sidebar social sponsor sponsored subscribe""".split()
)
_HEADER = frozenset(["header"])

_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe|template)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CONTENT_HINT_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|no|tag|category)[-_]|[-_](?:layout|free|enabled)$"
    r"|(?:article|entry|post|story)[-_]*[Hh]eader"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Node:
    """A block element, or a text block (tag `TEXT`) with ``linked`` characters of anchor text.

    ``label`` combines the tag with the element's first class or id. ``furniture`` is true if the
    markup identifies the element as boilerplate.
    """

    tag: str
    label: str
    furniture: bool = False
    text: str = ""
    linked: int = 0
    children: list["Node"] = field(default_factory=list)


def walk(node: Node) -> Iterator[Node]:
    """Yield a node and its descendants in document order."""
    stack = [node]
    while stack:
        yield (node := stack.pop())
        stack.extend(reversed(node.children))


def _build_element(tag: str, attributes: str, in_article: bool) -> Node:
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role")
    ).split()
    candidate_names = " ".join(
        name for name in names if not _CONTENT_HINT_PATTERN.search(name)
    )
    markers = _BOILERPLATE_WORDS.intersection(
        map(str.lower, _NAME_WORD_PATTERN.findall(candidate_names))
    )
    markers |= _BOILERPLATE_TAGS & {tag}
    is_hidden = "hidden" in attr_values or _HIDDEN_STYLE_PATTERN.search(
        attr_values.get("style", "")
    )
    is_boilerplate = bool(is_hidden or (markers - _HEADER if in_article else markers))
    label = f"{tag}.{re.sub(r'[-_][0-9]+', '', names[0])}" if names else tag
    return Node(tag, f"{label}!" if is_boilerplate else label, is_boilerplate)


class _PageBuilder:
    """Build a page's block tree incrementally, tracking the stack of open elements."""

    def __init__(self):
        self.root = Node("body", "body")
        self._open, self._tags = [self.root], [self.root.tag]
        self._pieces = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        # Stack holding the inline element being skipped and the elements open inside it.
        self._silenced = []
        # Per-tag counts for each stack, to avoid linear scans on deeply nested pages.
        self._times_open = defaultdict(int)
        self._times_silenced = defaultdict(int)

    def text(self, fragment: str) -> None:
        if fragment and not self._silenced:
            self._pieces.append(html.unescape(fragment))
            self._linked += self._in_link * len(self._pieces[-1])
            self._after_break &= fragment.isspace()

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = Node(TEXT, TEXT, text=text, linked=min(self._linked, len(text)))
            self._open[-1].children.append(block)
        self._pieces, self._linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _IGNORED_TAGS:
            return
        if self._silenced:
            if tag == self._silenced[0] or tag in _BLOCK_TAGS:
                self._silence(tag)
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self.text(" ")
            self._after_break = True
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif not attributes.endswith("/") and self._is_silent(tag, attributes):
            self._silence(tag)

    def _silence(self, tag: str) -> None:
        self._silenced.append(tag)
        self._times_silenced[tag] += 1

    def _is_silent(self, tag: str, attributes: str) -> bool:
        may_be_boilerplate = attributes and not self._times_open["pre"]
        return (
            tag in _NON_TEXT_TAGS
            or may_be_boilerplate
            and _build_element(tag, attributes, True).furniture
        )

    def _start_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        while self._tags[-1] in _TAGS_CLOSED_BY_BLOCK or self._tags[
            -1
        ] in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        is_plain = not attributes and tag not in _BOILERPLATE_TAGS
        in_article = self._times_open["article"] > 0
        element = (
            Node(tag, tag) if is_plain else _build_element(tag, attributes, in_article)
        )
        self._open[-1].children.append(element)
        self._open.append(element)
        self._tags.append(tag)
        self._times_open[tag] += 1

    def end(self, tag: str) -> None:
        if self._times_silenced.get(tag):
            while self._close_silenced() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self.end_block()
            if self._times_open[tag]:
                while self._silenced:
                    self._close_silenced()
                while self._close() != tag:
                    pass

    def _close_silenced(self) -> str:
        self._times_silenced[self._silenced[-1]] -= 1
        return self._silenced.pop()

    def _close(self) -> str:
        self._times_open[self._open.pop().tag] -= 1
        self._in_link &= self._tags[-1] in _TAGS_CLOSED_BY_BLOCK
        return self._tags.pop()


def parse_blocks(markup: str) -> Node:
    """Parse an HTML page into a block tree. Accepts any string, including malformed markup."""
    builder, position = _PageBuilder(), 0
    for token in _TOKEN_PATTERN.finditer(markup):
        builder.text(markup[position : token.start()])
        position = token.end()
        _, closing_slash, tag, attributes = token.groups()
        if tag and closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(markup[position:])
    builder.end_block()
    return builder.root
