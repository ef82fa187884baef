"""Parse an HTML page into weighted lines of plain text."""

import html
import re
from collections import Counter
from dataclasses import dataclass, replace

# Number of blank lines inserted between layout containers.
GAP_LINES = 3

# Weight multiplier for text outside a page's main element, applied again outside its articles.
_OUTSIDE_WEIGHT = 0.2
_PAGE, _MAIN, _ARTICLE = range(3)

# Confidence that a line is main text, based on its markup.
UNMARKED, MARKED, CERTAIN = range(3)

# HTML tags, grouped by how they affect text extraction.
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure h1 h2 h3 h4 "
    "h5 h6 hr legend li menu ol p pre summary table td th tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select svg template".split()
)

# Keywords in a class, ID or role that identify an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe".split()
)
# Names with these keywords, such as "has-sidebar", describe the layout rather than the element.
_LAYOUT_KEYWORDS = frozenset("category has layout no tag with without".split())

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<unseen>script|style|title|textarea|noscript|iframe)[\s/>].*?(?:</(?P=unseen)\s*>|\Z)
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_SPACE = re.compile(r"\s{2,}|[^\S ]", re.ASCII)
# Python rejects integers with thousands of digits; eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)


@dataclass(slots=True)
class _Element:
    """An open HTML element and the state inherited from its ancestors."""

    name: str = ""
    block: str = ""
    box: int = 0
    outer_box: int = 0
    standing: int = _PAGE
    in_link: bool = False
    in_form: bool = False
    is_furniture: bool = False


class _BlockTextParser:
    """Track a page's open elements and collect its text, one line per block."""

    def __init__(self) -> None:
        self.lines: list[tuple[str, int, int]] = []
        self._open = [_Element()]
        self._open_names: Counter[str] = Counter()
        self._n_boxes = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._last_boxes: set[int] = set()

    def start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.break_line()
            if name != "br":
                self.end(
                    name
                    if name in _IMPLICITLY_CLOSED_TAGS and self._open[-1].block == name
                    else "p"
                )
        if name not in _VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            self._open.append(self._child(name, attributes))
            self._open_names[name] += 1

    def end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.break_line()
        while self._open_names[name]:
            closed_name = self._open.pop().name
            self._open_names[closed_name] -= 1
            if closed_name == name:
                break

    def add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if raw_text and not (element.is_furniture or element.in_form):
            text = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text))
            self._pieces.append(text)
            if element.in_link and element.block not in _HEADING_TAGS:
                self._link_chars += len(text.strip())

    def break_line(self) -> None:
        if not self._pieces:
            return
        if text := _SPACE.sub(" ", "".join(self._pieces)).strip(" "):
            element = self._open[-1]
            # A container that holds text directly may just be a paragraph of its parent container.
            container_ids = (
                {element.box, element.outer_box}
                if element.block in _CONTAINER_TAGS
                else {element.box}
            )
            if container_ids.isdisjoint(self._last_boxes):
                self.lines += [("", 0, _PAGE)] * GAP_LINES
            self.lines.append(
                (text, max(0, len(text) - self._link_chars), element.standing)
            )
            self._last_boxes = container_ids
        self._pieces, self._link_chars = [], 0

    def _child(self, name: str, attributes: str) -> _Element:
        child = replace(self._open[-1], name=name)
        is_hidden, role, keywords = _parse_attribute_hints(attributes)
        if name in _BLOCK_TAGS:
            child.block = name
        if name in _CONTAINER_TAGS and child.standing != _ARTICLE:
            self._n_boxes += 1
            child.outer_box = (
                self._n_boxes if name in ("article", "main") else child.box
            )
            child.box = self._n_boxes
        # Some sites wrap the whole page in a form, or in a container named after its sidebar.
        if "main" in (name, role):
            child.standing = max(child.standing, _MAIN)
            child.in_form = child.is_furniture = False
        elif name == "form":
            child.in_form = True
        else:
            if name == "article":
                child.standing, child.in_form = _ARTICLE, False
            is_page_header = (
                name == "header" or "header" in keywords
            ) and child.standing != _ARTICLE
            has_boilerplate_keyword = name not in (
                "html",
                "body",
            ) and not keywords.isdisjoint(_BOILERPLATE_KEYWORDS)
            child.is_furniture |= (
                is_hidden
                or is_page_header
                or has_boilerplate_keyword
                or name in _BOILERPLATE_TAGS
            )
        child.in_link |= name == "a" and "href" in attributes.lower()
        return child


def text_lines(page: str) -> tuple[list[str], list[float], list[int]]:
    """Strip markup, scripts and boilerplate, and return the lines, weights and confidence marks.

    A line's weight is its number of non-link characters, reduced if the page has a main element or
    articles and the line is outside them. Lines inside them are ``MARKED``. A main element without
    articles is treated as the content, so its lines are ``CERTAIN`` unless they are mostly links.
    """
    parser, offset = _BlockTextParser(), 0
    for tag in _TAG.finditer(page):
        parser.add_text(page[offset : tag.start()])
        offset = tag.end()
        if tag["end"]:
            parser.end(tag["name"].lower())
        elif tag["name"]:
            parser.start(tag["name"].lower(), tag["attributes"])
    parser.add_text(page[offset:])
    parser.break_line()

    max_priority = max(
        (priority for _, n_chars, priority in parser.lines if n_chars), default=_PAGE
    )
    weights = [
        n_chars * _OUTSIDE_WEIGHT ** (max_priority - priority)
        for _, n_chars, priority in parser.lines
    ]
    marks = [
        (
            CERTAIN
            if priority == max_priority == _MAIN and 2 * n_chars > len(text)
            else MARKED if priority != _PAGE else UNMARKED
        )
        for text, n_chars, priority in parser.lines
    ]
    return [text for text, _, _ in parser.lines], weights, marks


def _parse_attribute_hints(attributes: str) -> tuple[bool, str, set[str]]:
    """Return whether an element is hidden, its role, and the keywords in its class, ID and role."""
    if not attributes:
        return False, "", set()
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(values.get(attr, "") for attr in ("class", "id", "role")).split()
    tokenized_names = (re.findall("[a-z]+", name) for name in names)
    keywords = {
        token
        for tokens in tokenized_names
        if _LAYOUT_KEYWORDS.isdisjoint(tokens)
        for token in tokens
    }
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return is_hidden, values.get("role", ""), keywords
