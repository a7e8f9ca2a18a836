"""Parse an HTML page into text blocks, each labelled with its tag path from the root.

Each path segment is a block element's tag plus the words in its class and id, so paragraphs in the
same container share a path that distinguishes them from those in other containers. The parser
tolerates malformed markup: end tags are implied as in HTML, and parsing takes linear time
regardless of nesting depth.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Flow blocks are part of the surrounding text; container blocks separate their content from it.
FLOW_TAGS = frozenset(
    "blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre"
    " summary table tbody tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "address article aside center dialog div fieldset footer form header main menu nav section"
    " td".split()
)
# Tags and class, id or role keywords that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template"
    " video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog footer header hidden"
    " masthead menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " replies reply share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)

# Tags that neither form text blocks nor affect how text is classified.
_IGNORED_TAGS = frozenset(
    "area b base big body code col em embed font head html i img input link meta param s small"
    " source strong sub sup track u wbr".split()
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
# Open blocks that each start tag implicitly closes. Every block also closes an open <p>.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(["p", *_HEADING_TAGS], _HEADING_TAGS),
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "li": {"li"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(iframe|noscript|script|style|textarea|title)[\s>] .*? (?:</\1[^>]*+>?|\Z)
      | <(/?) ([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# False positives: names describing an element's neighbours or topic, or the article's own header.
_MISLEADING_NAME_PATTERN = re.compile(
    r"\b(?:has|no|with|tag|category)-\S+|(?:article|entry|post)[-_]*header"
)
# Headings that introduce a section of reader comments or related links.
_BOILERPLATE_TITLE_PATTERN = re.compile(
    r"(?:(?:\d+ |reader |user )?comments|\d+ (?:comment|reply|replies|responses?)"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)|you m(?:ay|ight) also like)"
    r"(?: ?\(\d+\))?:?",
    re.IGNORECASE,
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_PUNCTUATION_PATTERN = re.compile("[.,;:!?…،؟।、。，！？]")


@dataclass(eq=False)
class TagPath:
    """The last segment of a tag path, with statistics for the text directly under it."""

    parent: "TagPath | None"
    tag: str
    words: frozenset[str] = frozenset()
    n_elements: int = 0
    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_marks: int = 0


def is_boilerplate(tag: str, words: frozenset[str]) -> bool:
    """Return whether the tag or attribute words indicate boilerplate such as a menu, ad or form."""
    return tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words)


def _extract_attribute_words(attributes: str) -> frozenset[str]:
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        names += " hidden"
    return frozenset(
        map(
            str.lower,
            _NAME_WORD_PATTERN.findall(_MISLEADING_NAME_PATTERN.sub("", names)),
        )
    )


class _Element(NamedTuple):
    """An open element. ``block`` is the stack depth of the nearest block, which may be itself."""

    tag: str
    path: TagPath
    block: int
    in_link: bool = False
    is_muted: bool = False
    n_blocks_before: int = 0


class Page:
    """A parsed HTML page.

    ``blocks`` holds ``(path, text)`` pairs in document order. ``paths`` lists parents before their
    children.

    Text in scripts, styles, HTML comments and inline boilerplate such as buttons is dropped. So is
    any container that starts with a subheading like "3 Comments", since it may share the article's
    path. A single ``<br>`` is treated as whitespace, and two in a row end a block.
    """

    def __init__(self, html: str):
        self.paths = [TagPath(None, "body")]
        self.blocks = []
        self._open = [_Element("body", self.paths[0], 0)]
        self._depths = defaultdict(list)
        self._steps = {}
        self._pieces = []
        self._after_break = False
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            _, is_end_tag, tag, attributes = markup.groups()
            if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                self._take_tag(tag, bool(is_end_tag), attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if raw_text and not element.is_muted:
            self._pieces.append(text := unescape(raw_text))
            self._after_break &= text.isspace()
            if element.in_link:
                element.path.n_link_chars += len(" ".join(text.split()))

    def _titled_box(self) -> int:
        """Return the depth of the generic container that starts with the open subheading, or 0."""
        heading = self._open[self._open[-1].block]
        if heading.tag == "h1" or heading.tag not in _HEADING_TAGS:
            return 0
        container = self._open[self._open[heading.block - 1].block]
        is_first_block = container.n_blocks_before == len(self.blocks) > 0
        return (
            container.block
            if is_first_block and container.tag in ("div", "section", "td")
            else 0
        )

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        if _BOILERPLATE_TITLE_PATTERN.fullmatch(text) and (depth := self._titled_box()):
            self._open[depth:] = [
                element._replace(is_muted=True) for element in self._open[depth:]
            ]
        elif text:
            path = self._open[-1].path
            self.blocks.append((path, text))
            path.n_blocks += 1
            path.n_chars += len(text)
            path.n_marks += len(_PUNCTUATION_PATTERN.findall(text))
        self._pieces.clear()

    def _close(self, depth: int) -> None:
        if self._open[-1].block >= depth:
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _take_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        is_block = tag in FLOW_TAGS or tag in CONTAINER_TAGS
        if tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
        elif tag in ("br", "hr"):
            self._end_block()
        elif is_end_tag:
            if self._depths[tag]:
                self._close(self._depths[tag][-1])
        elif is_block:
            self._open_block(tag, _extract_attribute_words(attributes))
        elif not attributes.endswith(('"/', "'/", " /")) and attributes != "/":
            _, path, block_depth, in_link, is_muted, _ = self._open[-1]
            in_link |= tag == "a" and "href" in attributes.lower()
            is_muted |= is_boilerplate(tag, _extract_attribute_words(attributes))
            self._push(_Element(tag, path, block_depth, in_link, is_muted))

    def _open_block(self, tag: str, words: frozenset[str]) -> None:
        self._end_block()
        while (
            parent := self._open[-1]
        ).path.tag == "p" or parent.path.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(parent.block)
        path_key = parent.path, tag, words
        if path_key not in self._steps:
            self.paths.append(self._steps.setdefault(path_key, TagPath(*path_key)))
        self._steps[path_key].n_elements += 1
        position_fields = {
            "block": len(self._open),
            "n_blocks_before": len(self.blocks),
        }
        self._push(
            parent._replace(tag=tag, path=self._steps[path_key], **position_fields)
        )

    def _push(self, element: _Element) -> None:
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)
