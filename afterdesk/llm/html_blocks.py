"""Parse an HTML page into text blocks and hash every element subtree that contains text."""

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import xxhash

PAGE_TYPE = pa.struct(
    {
        "content": pa.int64(),
        "blocks": pa.list_(
            pa.struct({"text": pa.string(), "subtrees": pa.list_(pa.int64())})
        ),
        "subtrees": pa.list_(pa.struct({"subtree": pa.int64(), "slot": pa.int64()})),
    }
)

# Matches a comment, an element whose content is never rendered, a tag, or a declaration.
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Boilerplate keywords in class, id and role attributes. Layout keywords also appear on wrappers
# around the whole page, so an article nested in such an element is still retained.
_ASIDE_KEYWORDS = frozenset(
    "alert comment comments complementary contentinfo dialog disqus navigation recommended related "
    "replies".split()
)
_LAYOUT_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs consent cookie cookies footer menu "
    "modal nav navbar newsletter notice pagination popup promo share sidebar social sponsor "
    "sponsored subscribe widget".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"(?:has|with|no|tag|category)[-_]\S*|([a-z]+)")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Deeper subtrees are kept or removed together with their ancestor at this depth.
_MAX_DEPTH = 64


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


@dataclass(slots=True)
class _Element:
    """An open element. ``slot`` is a hash of its DOM path (block tags and their classes)."""

    tag: str
    slot: int = 0
    in_article: bool = False
    in_link: bool = False
    aside: bool = False
    layout: bool = False

    def child(self, tag: str, attribute_text: str) -> "_Element":
        matches = (
            _ATTRIBUTE_PATTERN.findall(attribute_text.lower()) if attribute_text else ()
        )
        attributes = {name: "".join(value) for name, *value in matches}
        role = attributes.get("role", "")
        style = attributes.get("style", "")
        is_article = tag in ("article", "main") or role in ("article", "main")
        classes = "" if tag in ("html", "body") else attributes.get("class", "")
        tokens = (
            _NAME_TOKEN_PATTERN.findall(f"{classes} {attributes.get('id', '')} {role}")
            if matches
            else ()
        )
        is_hidden = "hidden" in attributes or bool(
            style and _HIDDEN_STYLE_PATTERN.search(style)
        )
        is_aside = (
            is_hidden
            or tag in _BOILERPLATE_TAGS
            or not _ASIDE_KEYWORDS.isdisjoint(tokens)
        )
        is_page_header = not self.in_article and (tag == "header" or "header" in tokens)
        is_layout = (
            is_page_header or tag == "form" or not _LAYOUT_KEYWORDS.isdisjoint(tokens)
        )
        return _Element(
            tag,
            (
                _hash_text(f"{self.slot} {tag} {classes}")
                if tag in _BLOCK_TAGS
                else self.slot
            ),
            self.in_article or is_article,
            self.in_link or tag == "a",
            self.aside or is_aside,
            (self.layout or is_layout) and not is_article,
        )


class _PageParser:
    """Event-driven HTML parser that tracks open elements and closes any left unclosed."""

    def __init__(self) -> None:
        self.blocks: list[tuple[str, list[int], bool]] = []
        self.subtrees: list[tuple[int, int | None] | None] = []
        self._open = [_Element("")]
        self._open_tags = Counter()
        # For each open block element, its index in ``subtrees`` and its content hashes.
        self._places: list[int] = []
        self._contents: list[list[int]] = [[]]
        self._texts: list[tuple[str, _Element]] = []

    def add_text(self, text: str) -> None:
        self._texts.append((html.unescape(text), self._open[-1]))

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self.end("p")
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
                self._close()
        if tag == "br":
            self.add_text(" ")
        is_self_closing = attribute_text[-2:] in ("/", " /", '"/', "'/")
        if tag in _VOID_TAGS or (is_self_closing and tag not in _BLOCK_TAGS):
            return
        self._open.append(self._open[-1].child(tag, attribute_text))
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._places.append(len(self.subtrees))
            self._contents.append([])
            self.subtrees.append(None)

    def end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def finish(self) -> None:
        self._end_block()
        while len(self._open) > 1:
            self._close()

    def _close(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag in _BLOCK_TAGS:
            self._end_block()
            index = self._places.pop()
            content_hashes = self._contents.pop()
            if content_hashes:
                slot = None if element.in_article else element.slot
                self.subtrees[index] = (
                    _hash_text(f"{element.slot} {content_hashes}"),
                    slot,
                )
                self._contents[-1].append(self.subtrees[index][0])
        return element.tag

    def _end_block(self) -> None:
        fragments, self._texts = self._texts, []
        if not fragments or not (
            block_text := " ".join("".join(text for text, _ in fragments).split())
        ):
            return
        self._contents[-1].append(_hash_text(block_text))
        retained = [
            (text, parent)
            for text, parent in fragments
            if not (parent.aside or parent.layout)
        ]
        if len(retained) < len(fragments):
            block_text = " ".join("".join(text for text, _ in retained).split())
        in_article = any(parent.in_article for _, parent in retained)
        link_length = sum(
            len(text.strip()) for text, parent in retained if parent.in_link
        )
        if block_text and (in_article or 2 * link_length <= len(block_text)):
            self.blocks.append((block_text, self._places[:_MAX_DEPTH], in_article))


def cut_page(source: bytes) -> dict:
    """Parse one HTML page into a ``PAGE_TYPE`` value.

    ``subtrees`` lists the distinct subtree hashes and their slots. The slot is null inside an
    article (an ``article`` or ``main`` tag or role). ``blocks`` holds the text blocks that pass the
    markup-based boilerplate filters, each with its enclosing subtrees. If any block is inside an
    article, only article blocks are returned. ``content`` is a hash of the returned blocks' text.
    """
    markup = source.decode("utf-8-sig", errors="replace")
    parser = _PageParser()
    position = 0
    for match in _MARKUP_PATTERN.finditer(markup):
        if match.start() > position:
            parser.add_text(markup[position : match.start()])
        position = match.end()
        _, is_end_tag, tag, attribute_text = match.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attribute_text)
    parser.add_text(markup[position:])
    parser.finish()

    has_article = any(in_article for _, _, in_article in parser.blocks)
    blocks = [
        (text, [parser.subtrees[index][0] for index in subtree_indices])
        for text, subtree_indices, in_article in parser.blocks
        if in_article or not has_article
    ]
    content_hash = _hash_text("\n".join(text for text, _ in blocks))
    return {
        "content": content_hash,
        "blocks": blocks,
        "subtrees": list(set(parser.subtrees) - {None}),
    }
