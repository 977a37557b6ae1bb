"""Parse HTML into a tree of block elements with text blocks as leaves.

Inline markup is flattened into the text, and elements without text are dropped. Parsing accepts any
input: as in browsers, missing end tags are inferred and unmatched ones are ignored. Hidden and ad
inline elements cannot be classified as nodes, so their text is skipped like script content.
"""

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache

# Block elements, grouped by their role on a page.
TAG_GROUPS = {
    "text": "",
    "box": "div center details hgroup",
    "section": "section",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 summary",
    "quotation": "blockquote pre",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "figure": "figure figcaption caption",
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset button label legend",
}

# Keywords in class, id and role attributes, grouped by the kind of element they indicate.
HINT_GROUPS = {
    "content": "article content main post entry story body text prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar "
    "topbar links tags toc skip",
    "header": "header head hdr masthead logo brand top",
    "footer": "footer foot ftr copyright legal contentinfo colophon bottom",
    "sidebar": "sidebar side aside widget related recommended popular trending teaser rail "
    "teasers more complementary share sharing social meta byline",
    "notice": "cookie cookies consent gdpr notice alert modal popup dialog overlay newsletter "
    "subscribe signup login search paywall disclaimer",
    "advert": "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo",
    "comment": "comment comments cmt reply replies respond responses discussion thread feedback",
    "hidden": "hidden",
}

_TAG_TO_GROUP = {
    tag: i for i, tags in enumerate(TAG_GROUPS.values()) for tag in tags.split()
}
_HINT_WORD_TO_BIT = {
    w: 1 << i for i, words in enumerate(HINT_GROUPS.values()) for w in words.split()
}
_TEXT, _BOX = 0, _TAG_TO_GROUP["div"]

# Inline elements that are skipped when they have one of the hints in the mask.
_INLINE_TAGS = set("span a ins small b i em strong font sup".split())
_SKIPPED_HINTS_MASK = _HINT_WORD_TO_BIT["advert"] | _HINT_WORD_TO_BIT["hidden"]

# Elements whose content is not part of the page text.
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript template iframe svg select object".split()
}
# Open elements that each start tag implicitly closes. Every block also closes an open paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Trees:
    """DOM nodes for a batch of pages, stored as parallel lists in document order.

    Attributes:
        parent: Index of the parent node. A page's root is its own parent.
        end: Exclusive end index of the node's subtree.
        group: Index of the node's tag group in ``TAG_GROUPS``.
        hints: Bitmask of the ``HINT_GROUPS`` matched by the node's attributes.
        text: Decoded, whitespace-normalized text of a leaf. Empty for elements.
        linked: Number of characters of that text that are inside links.
    """

    def __init__(self, pages: list[str]):
        self.parent, self.end, self.group, self.hints, self.text, self.linked = (
            [] for _ in range(6)
        )
        self._hints = cache(_hints)
        for page in pages:
            self._add_page(page)

    def _add_page(self, page: str) -> None:
        # Create nodes lazily, once an open element is known to contain text.
        tag_stack = [("", "")]
        node_stack = [self._add_node(len(self.parent), _BOX)]
        open_counts = Counter()

        def close_element() -> str:
            if len(node_stack) == len(tag_stack):
                self.end[node_stack.pop()] = len(self.parent)
            open_counts[tag_stack[-1][0]] -= 1
            return tag_stack.pop()[0]

        for text, link_chars, tag, attributes in _iter_text_blocks(page, self._hints):
            if text:
                for name, raw_attrs in tag_stack[len(node_stack) :]:
                    group = _TAG_TO_GROUP.get(name, _BOX)
                    hints = self._hints(
                        raw_attrs
                        if name in _TAG_TO_GROUP
                        else f"{raw_attrs} role={name}"
                    )
                    node_stack.append(self._add_node(node_stack[-1], group, hints))
                self._add_node(
                    node_stack[-1], _TEXT, 0, text, min(link_chars, len(text))
                )
            if attributes is not None:
                while tag_stack[-1][0] == "p" or tag_stack[-1][
                    0
                ] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                    close_element()
                tag_stack.append((tag, attributes))
                open_counts[tag] += 1
            elif tag and open_counts[tag]:
                while close_element() != tag:
                    pass
        while tag_stack:
            close_element()

    def _add_node(self, parent: int, group: int, hints=0, text="", link_chars=0) -> int:
        self.parent.append(parent)
        self.end.append(len(self.parent))
        self.group.append(group)
        self.hints.append(hints)
        self.text.append(text)
        self.linked.append(link_chars)
        return len(self.parent) - 1


def _hints(attributes: str) -> int:
    parsed_attrs = [
        (name.lower(), value) for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    ]
    hint_text = " ".join(
        value for name, value in parsed_attrs if name in ("class", "id", "role")
    )
    words = {word.lower() for word in _WORD_PATTERN.findall(hint_text)}
    style = dict(parsed_attrs).get("style", "").replace(" ", "")
    if "hidden" in dict(parsed_attrs) or "display:none" in style:
        words.add("hidden")
    return sum({_HINT_WORD_TO_BIT.get(word, 0) for word in words})


def _iter_text_blocks(
    page: str, get_hints: Callable[[str], int]
) -> Iterator[tuple[str, int, str, str | None]]:
    """Yield each text block with its link character count and the block tag that ends it.

    The last tuple item is the attribute string for a start tag, and None otherwise.
    """
    chunks, link_chars, position = [], 0, 0
    # Number of blocks open inside the current link; a link ends with its enclosing block.
    link_depth = -1
    # The inline tag being skipped, and its nesting depth counted from the skipped element.
    skip_tag, skip_depth = "", 0
    while match := _MARKUP_PATTERN.search(page, position):
        if match.start() > position and not skip_depth:
            chunks.append(_unescape_html(page[position : match.start()]))
            link_chars += len(chunks[-1]) * (link_depth >= 0)
        position = match.end()
        is_end, tag, attributes = match.groups("")
        tag = tag.lower()
        is_break = tag in ("br", "hr")
        if skip_depth:
            skip_depth += (tag == skip_tag) * (-1 if is_end else 1)
        elif tag in _INLINE_TAGS and get_hints(attributes) & _SKIPPED_HINTS_MASK:
            skip_tag = tag
            skip_depth = int(not is_end and not attributes.endswith("/"))
        if is_break or tag in _TAG_TO_GROUP or "-" in tag:
            text = " ".join("".join(chunks).split()) if chunks else ""
            yield text, link_chars, tag, None if is_end or is_break else attributes
            chunks, link_chars = [], 0
            # Stop skipping so that an unclosed inline element does not drop subsequent blocks.
            skip_depth *= is_break
            if link_depth >= 0 and not is_break:
                link_depth += -1 if is_end else 1
        elif tag == "a":
            link_depth = 0 if "href" in attributes.lower() else -1
        elif (
            tag in _SKIPPED_TAG_END_PATTERNS
            and not is_end
            and not attributes.endswith("/")
        ):
            position = _SKIPPED_TAG_END_PATTERNS[tag].search(page, position).end()
    if not skip_depth:
        chunks.append(_unescape_html(page[position:]))
    yield " ".join("".join(chunks).split()), link_chars, "", None


def _unescape_html(text: str) -> str:
    # Replace oversized numeric references: Python cannot parse integers with thousands of digits.
    return (
        html.unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )
