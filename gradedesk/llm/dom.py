"""Parse possibly malformed HTML into a simplified DOM tree for comparing pages.

Inline markup is stripped, consecutive paragraphs are merged into one leaf, and elements that the markup identifies
as boilerplate are dropped. Pages sharing a template then usually have the same shape, regardless of text length.
"""

import html
import re
from collections import Counter
from itertools import batched


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


_CONTAINERS = _name_set(
    "article center details div fieldset figure hgroup main section"
)
_HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
_LISTS = _name_set("dl ol table ul")
_PROSE = (
    _HEADINGS
    | _LISTS
    | _name_set("address blockquote caption dd dt figcaption li p pre summary td th tr")
)
_BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
_BLOCKS = _CONTAINERS | _PROSE | _BOILERPLATE_TAGS
_VOID = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_BOILERPLATE_TAGS = _VOID | _name_set("body head html main")
_CONTROLS = _name_set("audio button canvas label object select svg video")
# Maps each tag to the start tags that close it implicitly.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCKS,
    "li": _name_set("li"),
    "tr": _name_set("tr"),
    **dict.fromkeys(("dd", "dt"), _name_set("dd dt")),
    **dict.fromkeys(("td", "th"), _name_set("td th tr")),
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}
# Keywords in a class, id or role that indicate menus, headers, footers, sidebars, notices, ads or comments.
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related search share sidebar social sponsor sponsored subscribe toolbar topbar widget"
)
_CONTENT_KEYWORDS = _name_set("article entry post story")
_MIN_UNMARKED_CONTENT_LENGTH = 500
_STATE_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_MAX_DEPTH = 200

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(iframe|noscript|script|style|template|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python's int conversion rejects strings with thousands of digits; a valid code point has at most seven.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class Element:
    """A block-level element whose `children` are elements or text runs (lists of text blocks)."""

    def __init__(
        self,
        tag: str,
        name: str = "",
        is_boilerplate: bool = False,
        is_main: bool = False,
    ):
        self.tag = tag
        self.name = name
        self.furniture = is_boilerplate
        self.main = is_main
        self.children: list[Element | list[str]] = []
        self.characters = self.link_characters = 0
        self.has_headline = tag == "h1"
        self.has_story = False

    def add_run(self, blocks: list[str]) -> None:
        """Append text blocks, extending the last child if it is already a text run."""
        if self.children and isinstance(self.children[-1], list):
            self.children[-1] += blocks
        else:
            self.children.append(blocks)


def _classify(tag: str, attribute_text: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's name without digits, its boilerplate signals, and whether it is marked as main content."""
    attributes = {
        name: "".join(values)
        for name, *values in _ATTRIBUTE.findall(attribute_text.lower())
    }
    identifiers = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    words = re.findall("[a-z]+", _STATE_CLASS.sub("", identifiers))
    boilerplate_signals = _BOILERPLATE_KEYWORDS.intersection(words) | (
        _BOILERPLATE_TAGS | _CONTROLS
    ) & {tag}
    if tag in _HEADINGS or not _CONTENT_KEYWORDS.isdisjoint(words):
        boilerplate_signals -= {"header"}
    if tag in _HEADINGS and "class" not in attributes:
        boilerplate_signals = frozenset()
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        boilerplate_signals |= {"hidden"}
    is_main = (
        tag in ("article", "main")
        or attributes.get("role") == "main"
        or attributes.get("itemprop") == "articlebody"
    )
    return (
        "-".join(words[:4]),
        frozenset() if tag in _NON_BOILERPLATE_TAGS else boilerplate_signals,
        is_main,
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.path = [Element("html")]
        self.open_tags: Counter[str] = Counter()
        self.pending: list[str] = []
        self.in_link = False
        self.muted: list[str] = []

    def text(self, text: str) -> None:
        if not self.muted:
            self.pending.append(
                html.unescape(_OVERSIZED_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self.in_link and not self.open_tags["h1"]:
                self.path[-1].link_characters += len(" ".join(self.pending[-1].split()))

    def end_block(self) -> None:
        if self.pending:
            if block := " ".join("".join(self.pending).split()):
                self.path[-1].add_run([block])
                self.path[-1].characters += len(block)
            self.pending.clear()

    def start(self, tag: str, attributes: str) -> None:
        is_plain = (
            tag not in _BOILERPLATE_TAGS
            and tag not in _CONTROLS
            and tag not in ("article", "main")
            and not attributes
        )
        name, boilerplate_signals, is_main = (
            ("", frozenset(), False) if is_plain else _classify(tag, attributes)
        )
        if tag in _BLOCKS:
            self.end_block()
            while (
                tag in _IMPLICITLY_CLOSED_BY.get(self.path[-1].tag, ())
                or len(self.path) > _MAX_DEPTH
            ):
                self.close()
            is_article_header = boilerplate_signals == {"header"} and any(
                element.main for element in self.path
            )
            self.path.append(
                Element(
                    tag,
                    name,
                    bool(boilerplate_signals) and not is_article_header,
                    is_main,
                )
            )
            self.open_tags[tag] += 1
        elif tag in ("br", "hr"):
            self.end_block()
        elif (
            boilerplate_signals or self.muted[-1:] == [tag]
        ) and not attributes.endswith("/"):
            self.muted.append(tag)
        elif tag == "a":
            self.in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_block()
            self.muted.clear()
            self.in_link = False
            while self.open_tags[tag] and self.close().tag != tag:
                pass
        elif self.muted[-1:] == [tag]:
            self.muted.pop()
        elif tag == "a":
            self.in_link = False

    def close(self) -> Element:
        """Close the innermost element, then drop it, merge it into a text run or attach it to its parent."""
        element = self.path.pop()
        parent = self.path[-1]
        self.open_tags[element.tag] -= 1
        is_menu = (
            (element.tag in _LISTS or element.tag in _CONTAINERS)
            and not element.main
            and element.link_characters > 0.7 * element.characters
        )
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        non_link_characters = element.characters - element.link_characters
        wraps_main_content = element.has_story or (
            element.has_headline and non_link_characters >= _MIN_UNMARKED_CONTENT_LENGTH
        )
        if ((element.furniture or is_menu) and not wraps_main_content) or not (
            element.children or element.main
        ):
            return element
        parent.characters += element.characters
        parent.link_characters += element.link_characters
        parent.has_headline |= element.has_headline
        parent.has_story |= (
            element.has_story
            or element.tag == "main"
            or (element.main and element.has_headline)
        )
        is_run = (
            element.tag in _PROSE
            and element.tag != "h1"
            and all(isinstance(c, list) for c in element.children)
        )
        prev_sibling = parent.children[-1] if parent.children else None
        if is_run and element.children and not element.name:
            parent.add_run(element.children[0])
        elif (
            is_run
            and element.children
            and isinstance(prev_sibling, Element)
            and prev_sibling.name == element.name
        ):
            prev_sibling.add_run(element.children[0])
        else:
            parent.children.append(element)
        return element


def outline(page: str) -> tuple[str, list[str]]:
    """Return a page's shape (its serialized tree structure) and the text of each leaf in document order.

    The shape has one `depth label` line per node. Leaves are labelled `#`, and labels of elements marked as
    main content end in `!`. Text blocks within a leaf are joined by newlines.
    """
    builder = _TreeBuilder()
    leading_text, *tokens = _MARKUP.split(page.removeprefix("\ufeff"))
    builder.text(leading_text)
    for _skipped, slash, tag, attributes, text in batched(tokens, 5):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.end_block()
    while len(builder.path) > 1:
        builder.close()

    lines, texts = [], []

    def visit(node: Element | list[str], depth: int) -> None:
        if isinstance(node, list):
            lines.append(f"{depth} #")
            texts.append("\n".join(node))
        else:
            lines.append(f"{depth} {node.tag}.{node.name}{'!' if node.main else ''}")
            for child in node.children:
                visit(child, depth + 1)

    visit(builder.path[0], 0)
    return "\n".join(lines), texts
