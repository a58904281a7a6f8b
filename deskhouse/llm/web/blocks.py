"""Parse an HTML page into text blocks and hash the DOM subtrees that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# Elements that don't interrupt a line of text.
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
# Elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are not rendered as text and may appear in the middle of a word.
_INVISIBLE_TAGS = frozenset(
    "canvas iframe noscript object script style svg template title".split()
)
# Tags, ARIA roles and `class` or `id` names that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select textarea".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe""".split()
)
# Elements that contain the main content of a page.
_CONTENT_TAGS = frozenset(("article", "main"))
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = dict(
    li="li", dt="dt dd", dd="dt dd", td="td th", th="td th", tr="td th tr"
)

# Modifier classes such as "has-sidebar" describe an element's features or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|category|tag)[-_]\S*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits. Truncating a character reference to eight
# digits is safe because no valid code point has that many.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


class Page(NamedTuple):
    """The text blocks left after markup-based filtering, and the subtrees that contain them.

    Each subtree is a tuple of its hash and the ``start`` and ``end`` of its blocks. ``is_marked``
    is true if the page marks its main content, in which case the blocks outside it are empty.
    """

    blocks: list[str]
    subtrees: list[tuple[int, int, int]]
    is_marked: bool


@dataclass
class _Element:
    """An open element and the parser state at its start tag."""

    tag: str
    start: int = 0
    pieces: list[str] = field(default_factory=list)
    pieces_before: int = 0
    contents_before: int = 0
    is_furniture: bool = False
    seems_furniture: bool = False
    is_content: bool = False
    digest: xxhash.xxh64 = field(default_factory=xxhash.xxh64)


def read_page(html: str) -> Page:
    """Parse any string as HTML, tolerating malformed markup.

    Unmatched end tags are ignored, and unclosed elements are closed with their parent.
    """
    parser = _BlockParser()
    html = _OVERLONG_CHARREF_PATTERN.sub(r"&#0\1", html.removeprefix("\ufeff"))
    # HTML has no marked sections, and the parser raises an error on unrecognised ones.
    parser.feed(html.replace("<![", "<!"))
    return parser.finish()


class _BlockParser(HTMLParser):
    """Track open elements on a stack and roll back boilerplate when its element closes."""

    def __init__(self) -> None:
        super().__init__()
        self._blocks: list[str] = []
        self._pieces: list[str] = []
        self._subtrees: list[tuple[int, int, int]] = []
        self._contents: list[tuple[str, int, int]] = []
        self._stack = [_Element("")]
        self._open: Counter[str] = Counter()

    def handle_data(self, data: str) -> None:
        self._pieces.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self._pieces.append("" if tag in _INLINE_TAGS else " ")
            return
        if _is_block(tag):
            self._end_block()
            self._end_implied(tag)
        attributes = {name: value or "" for name, value in attrs}
        self._open[tag] += 1
        self._stack.append(
            _Element(
                tag,
                start=len(self._blocks),
                pieces=self._pieces,
                pieces_before=len(self._pieces),
                contents_before=len(self._contents),
                is_furniture=tag in _INVISIBLE_TAGS or tag in _BOILERPLATE_TAGS,
                seems_furniture=self._seems_furniture(tag, attributes),
                is_content=tag in _CONTENT_TAGS
                or attributes.get("role") in _CONTENT_TAGS,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in ("br", "p") and not self._open[tag]:
            self._pieces.append(" ")
        while self._open[tag] and (
            tag not in _INLINE_TAGS or not _is_block(self._stack[-1].tag)
        ):
            if self._close() == tag:
                break

    def finish(self) -> Page:
        self.close()
        while len(self._stack) > 1:
            self._close()
        self._end_block()

        content_spans = [
            span for span in self._contents if span[0] == "article"
        ] or self._contents
        blocks = [""] * len(self._blocks) if content_spans else self._blocks
        for _, start, end in content_spans:
            blocks[start:end] = self._blocks[start:end]
        subtrees = [
            tree for tree in self._subtrees if blocks[tree[1]] and blocks[tree[2] - 1]
        ]
        return Page(blocks, subtrees, bool(content_spans))

    def _seems_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        labels = f"{attributes.get('class', '')} {attributes.get('id', '')}"
        names = {
            part.lower()
            for part in _NAME_PART_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", labels)
            )
        }
        # A header inside the content holds its title, and syntax highlighters use "comment" classes.
        is_site_header = "header" in (tag, *names) and not any(
            map(self._open.get, _CONTENT_TAGS)
        )
        is_code = self._open["pre"] or self._open["code"]
        return bool(
            tag == "form"
            or is_site_header
            or (names & _BOILERPLATE_NAMES and not is_code)
            or attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )

    def _end_implied(self, tag: str) -> None:
        if self._open["p"] and not any(map(self._open.get, _INVISIBLE_TAGS)):
            self.handle_endtag("p")
        while self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, "").split():
            self._close()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._blocks.append(text)
            self._stack[-1].digest.update(f"{text}\n".encode(errors="replace"))
        self._pieces = []

    def _close(self) -> str:
        if _is_block(self._stack[-1].tag):
            self._end_block()
        element = self._stack.pop()
        self._open[element.tag] -= 1
        # A form, or a wrapper named "sidebar-layout", may enclose the page's first article.
        wraps_content = element.contents_before == 0 and len(self._contents) > 0
        if element.is_furniture or (element.seems_furniture and not wraps_content):
            self._take_back(element)
        elif len(self._blocks) > element.start:
            element.digest.update(element.tag.encode())
            digest = element.digest.digest()
            self._stack[-1].digest.update(digest)
            block_span = element.start, len(self._blocks)
            self._subtrees.append((int.from_bytes(digest, signed=True), *block_span))
            if element.is_content:
                self._contents.append((element.tag, *block_span))
        return element.tag

    def _take_back(self, element: _Element) -> None:
        self._pieces = element.pieces
        self._pieces[element.pieces_before :] = [" "] * (
            len(self._blocks) > element.start
        )
        del self._blocks[element.start :]
        del self._contents[element.contents_before :]
        while self._subtrees and self._subtrees[-1][1] >= element.start:
            self._subtrees.pop()


def _is_block(tag: str) -> bool:
    return tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS
