"""Parse a possibly malformed HTML page into an ElementTree with browser-style error recovery.

This is the only step Spark's built-in functions cannot express, as `xpath` needs well-formed XML.
The parser handles omitted end tags, implied html, head, body, tbody and tr elements, misplaced
table content, unclosed and misnested formatting tags, raw text, templates and truncated pages, at
any nesting depth.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from html.entities import html5
from xml.etree.ElementTree import Element, SubElement

from macrofeeds.functions.text import WHITESPACE

# Element categories from the HTML standard's tree construction rules.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_METADATA_TAGS = {
    "base",
    "link",
    "meta",
    "noframes",
    "script",
    "style",
    "template",
    "title",
}
_FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_SCOPE_TAGS = {"caption", "table", "td", "th"}
_SPECIAL_TAGS = _BLOCK_TAGS | _SCOPE_TAGS
_LIST_ITEM_SCOPE_TAGS = _SPECIAL_TAGS - {"address", "div", "p"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
}
_TABLE_SECTION_TAGS = ("tbody", "thead", "tfoot")
_TABLE_STRUCTURE_TAGS = {"table", "tr", *_TABLE_SECTION_TAGS}
# Required ancestors between a table and each of its parts. A missing level defaults to its first tag.
_TABLE_ANCESTORS = {
    **dict.fromkeys(("caption", "colgroup", *_TABLE_SECTION_TAGS), ()),
    "col": (("colgroup",),),
    "tr": (_TABLE_SECTION_TAGS,),
    **dict.fromkeys(("td", "th"), (_TABLE_SECTION_TAGS, ("tr",))),
}
# The standard's limit on how many blocks one end tag can move out of a formatting element.
_MAX_ADOPTION_ITERATIONS = 8
# Child tags that each parent accepts without error recovery. These cover most of a typical page.
_PLAIN_CHILDREN = {
    **dict.fromkeys(
        ("body", "div", "li", "td", "th"), {"div", "p", "span", "strong", "ul"}
    ),
    **dict.fromkeys(_TABLE_SECTION_TAGS, {"tr"}),
    "tr": {"td", "th"},
    "ul": {"li"},
}

# Browsers drop NUL from text, so it is safe to use as a sentinel for rendered line breaks.
_BREAK_MARKER = "\0"
_STRIP_CHARS = f"{_BREAK_MARKER} \n"
_TAG_SEPARATORS = dict.fromkeys(
    _HEADING_TAGS | {"br", "caption", "div", "li", "p", "td", "th"}, _BREAK_MARKER
)
_WHITESPACE_RE = re.compile(f"[{WHITESPACE}]+")
_TAG_TAIL_PATTERN = r"""((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+)>"""
# A comment inside a script may open a nested script, whose end tag does not close the outer one.
_SCRIPT_BODY_PATTERN = r"""(?: [^<]++
              | <!(?=--) (?: <script[\s/>] (?:(?!-->|</script[\s/>]).)*+ (?:</script[\s/>])?
                           | (?!-->|</script[\s/>]). )*+
              | <(?!/script[\s/>]) )*+"""
# Matches a raw-text element, a tag or non-element markup, plus the text that follows it.
_TOKEN_RE = re.compile(
    rf"""(?: <(?: ((script)|style|title|textarea|iframe|noembed|noframes|xmp)(?=[\s/>]){_TAG_TAIL_PATTERN}
                      ((?(2){_SCRIPT_BODY_PATTERN}|.*?))(?:</\1(?=[\s/>])[^>]*>?|\Z)
                | (/?)([a-z][^\s/>]*+){_TAG_TAIL_PATTERN}
                | /?[a-z].* | !--(?:-?>|.*?(?:--!?>|\Z)) | [!/?][^>]*>? )
           | \A )
         ((?:[^<]++|<(?![a-z!?]|/.))*+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_RE = re.compile(r"&(#\w+;?|[a-zA-Z0-9]+[;=]?)", re.ASCII)


def parse(page: str) -> Element:
    """Parse an HTML page and return its document node, whose only child is `html`.

    Tags that need no error recovery are handled inline, because this loop dominates job runtime.
    """
    builder = _TreeBuilder()
    open_elements = builder.open
    depths = builder.depths
    pending_formatting = builder.interrupted
    tokens = iter(_TOKEN_RE.findall(_normalize_html(page)))
    for raw_tag, _, raw_attr_text, content, slash, tag, attr_text, text in tokens:
        tag, current = tag.lower(), open_elements[-1]
        if slash:
            if tag == current.tag and tag != "body" and not pending_formatting:
                open_elements.pop()
            else:
                builder.end(tag)
        elif tag in _PLAIN_CHILDREN.get(current.tag, ()) and not pending_formatting:
            element = SubElement(
                current, tag, _parse_attributes(attr_text) if attr_text else {}
            )
            element.text = element.tail = _TAG_SEPARATORS.get(tag, "")
            depths[tag].append(len(open_elements))
            open_elements.append(element)
            if tag != "tr" and "&" not in text:
                element.text += text
                continue
        elif tag == "template":
            builder.start(tag, attr_text.rstrip("/"))
            open_elements.pop()
            text = _skip_template(tokens)
        elif tag:
            builder.start(tag, attr_text)
        elif tag := raw_tag.lower():
            builder.start(tag, raw_attr_text.rstrip("/"))
            content = unescape(content) if tag in ("title", "textarea") else content
            open_elements.pop().text = "" if tag in ("script", "style") else content
        if text:
            builder.text(unescape(text))
    return builder.document


def _skip_template(tokens: Iterator[tuple[str, ...]]) -> str:
    """Skip a template's content, which is not part of the page, and return the text after it."""
    depth = 1
    for *_, slash, tag, _, text in tokens:
        if tag.lower() == "template":
            depth += -1 if slash else 1
            if not depth:
                return text
    return ""


def plain_text(element: Element) -> str:
    """Concatenate all text within the element without normalizing whitespace."""
    return "".join(element.itertext()).replace(_BREAK_MARKER, "")


def rendered_text(element: Element) -> str:
    """Return the text as rendered: one line per block, collapsed whitespace and no empty lines."""
    text = ("".join(element.itertext()) if len(element) else element.text or "").strip(
        _STRIP_CHARS
    )
    # Space is the only printable whitespace character, so this text is already one normalized line.
    if text.isprintable() and "  " not in text:
        return text
    lines = _WHITESPACE_RE.sub(" ", text).split(_BREAK_MARKER)
    return "\n".join([trimmed for line in lines if (trimmed := line.strip(" "))])


def _normalize_html(page: str) -> str:
    """Normalize newlines, strip NULs and BOMs, and replace character references too long for `int`."""
    page = (
        page.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace(_BREAK_MARKER, "")
        .lstrip("\ufeff")
    )
    return re.sub("&#[0-9]{99,}", "&#0", page)


def _parse_attributes(attr_text: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of a duplicate name."""
    attributes = {}
    for name, double_quoted, single_quoted, unquoted in reversed(
        _ATTRIBUTE_RE.findall(attr_text)
    ):
        value = double_quoted or single_quoted or unquoted
        attributes[name.lower()] = (
            _ENTITY_RE.sub(_unescape_attribute_entity, value) if "&" in value else value
        )
    return attributes


def _unescape_attribute_entity(found: re.Match) -> str:
    """Decode an entity. Unlike in text, names must match in full, so '?a=1&copy=2' is unchanged."""
    return (
        unescape(found[0])
        if found[1].startswith("#")
        else html5.get(found[1], found[0])
    )


class _TreeBuilder:
    """Build the tree, tracking open elements and implicitly closed formatting elements to reopen."""

    def __init__(self) -> None:
        self.document = Element("document")
        self.html = SubElement(self.document, "html")
        self.head = SubElement(self.html, "head")
        self.open = [SubElement(self.html, "body")]
        # Indexes into `open` by tag. Entries for closed elements are removed lazily on lookup.
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.interrupted: dict[str, dict[str, str]] = {}

    def start(self, tag: str, attr_text: str) -> None:
        attributes = _parse_attributes(attr_text) if attr_text else {}
        if tag in _TABLE_ANCESTORS:
            if not self._enter_table(_TABLE_ANCESTORS[tag]):
                return
        elif tag in ("html", "head", "body"):
            next(self.html.iter(tag)).attrib.update(attributes)
            return
        else:
            self._make_room(tag)
        self._push(tag, attributes)
        if tag in _VOID_TAGS or (attr_text.endswith("/") and self._innermost(["svg"])):
            self.open.pop()

    def end(self, tag: str) -> None:
        if self.interrupted.pop(tag, None) is not None or tag == "body":
            return
        if self.open[-1].tag == tag:
            self.open.pop()
        elif tag == "table" or tag in _TABLE_ANCESTORS:
            self._close({tag}, {"table"})
            self.interrupted.clear()
        else:
            tags_to_close = _HEADING_TAGS if tag in _HEADING_TAGS else {tag}
            boundary_tags = (
                _SCOPE_TAGS
                if tag in _BLOCK_TAGS or tag in _FORMATTING_TAGS
                else _SPECIAL_TAGS
            )
            if not self._close(tags_to_close, boundary_tags) and tag in ("p", "br"):
                self._push(tag, {})
                self.open.pop()

    def text(self, text: str) -> None:
        parent = self.open[-1]
        index = len(parent)
        is_table_indentation = parent.tag in _TABLE_STRUCTURE_TAGS and not text.strip(
            " \t\n\f"
        )
        if not is_table_indentation:
            self._resume_formatting()
            parent, index = self._place()
        if index:
            parent[index - 1].tail += text
        else:
            parent.text = (parent.text or "") + text

    def _make_room(self, tag: str) -> None:
        """Close the open elements that cannot contain `tag`."""
        if tag in _IMPLIED_END_TAGS:
            self._close(_IMPLIED_END_TAGS[tag], _LIST_ITEM_SCOPE_TAGS)
        elif tag in ("a", "table"):
            self._close({tag}, _SCOPE_TAGS)
            self.interrupted.pop(tag, None)
        if tag in _BLOCK_TAGS:
            self._close({"p"}, _SPECIAL_TAGS)
            if tag in _HEADING_TAGS and self.open[-1].tag in _HEADING_TAGS:
                self.open.pop()
        else:
            self._resume_formatting()

    def _enter_table(self, ancestors: tuple[tuple[str, ...], ...]) -> bool:
        """Leave exactly `ancestors` open in the innermost table. Return False if no table is open."""
        depth = self._innermost(["table"]) + 1
        if depth == 1:
            return False
        for allowed_tags in ancestors:
            if depth == len(self.open) or self.open[depth].tag not in allowed_tags:
                del self.open[depth:]
                self._push(allowed_tags[0], {})
            depth += 1
        del self.open[depth:]
        self.interrupted.clear()
        return True

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0, without a stack scan."""
        max_depth = 0
        for tag in tags:
            depths = self.depths.get(tag)
            while depths and (
                depths[-1] >= len(self.open) or self.open[depths[-1]].tag != tag
            ):
                depths.pop()
            if depths and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth

    def _close(self, tags: set[str], boundary_tags: set[str]) -> bool:
        """Close the innermost element in `tags` and its descendants, unless a boundary comes first."""
        depth = self._innermost(tags)
        if not depth or (
            depth + 1 < len(self.open) and depth < self._innermost(boundary_tags)
        ):
            return False
        for _ in range(_MAX_ADOPTION_ITERATIONS):
            target, *descendants = self.open[depth:]
            block_index = next(
                (i for i, e in enumerate(descendants) if e.tag in _BLOCK_TAGS), None
            )
            if block_index is None or target.tag not in _FORMATTING_TAGS:
                self.interrupted |= {
                    e.tag: e.attrib for e in descendants if e.tag in _FORMATTING_TAGS
                }
                del self.open[depth:]
                break
            depth = self._adopt(depth, depth + 1 + block_index)
        return True

    def _adopt(self, depth: int, block_depth: int) -> int:
        """Run one step of the adoption agency algorithm for the formatting element at `depth`.

        Move the block out of that element, wrap the block's content in a clone of the element, and
        return the depth of the clone.
        """
        formatting, *intermediates, block = self.open[depth : block_depth + 1]
        descendants = self.open[block_depth + 1 :]
        del self.open[block_depth - 1][-1], self.open[depth:]
        for element in intermediates:
            if element.tag in _FORMATTING_TAGS:
                self._push(element.tag, element.attrib)
        parent, index = self._place()
        parent.insert(index, block)
        clone = Element(formatting.tag, formatting.attrib)
        separator = _TAG_SEPARATORS.get(block.tag, "")
        clone.text, clone.tail, clone[:] = (
            block.text.removeprefix(separator),
            "",
            block[:],
        )
        block.text, block[:] = separator, [clone]
        for element in (block, clone, *descendants):
            self._open(element)
        return len(self.open) - len(descendants) - 1

    def _resume_formatting(self) -> None:
        for tag, attributes in self.interrupted.items():
            self._push(tag, attributes)
        self.interrupted.clear()

    def _place(self) -> tuple[Element, int]:
        """Return the parent and index at which to insert new content.

        Content misplaced between table cells is inserted before the table (foster parenting).
        """
        parent = self.open[-1]
        if parent.tag not in _TABLE_STRUCTURE_TAGS:
            return parent, len(parent)
        parent = next(
            e for e in reversed(self.open) if e.tag not in _TABLE_STRUCTURE_TAGS
        )
        return parent, len(parent) - 1

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(tag, attributes)
        element.text = element.tail = _TAG_SEPARATORS.get(tag, "")
        if tag in _TABLE_ANCESTORS:
            self.open[-1].append(element)
        elif tag in _METADATA_TAGS and not len(self.open[0]):
            self.head.append(element)
        else:
            parent, index = self._place()
            parent.insert(index, element)
        self._open(element)

    def _open(self, element: Element) -> None:
        self.depths[element.tag].append(len(self.open))
        self.open.append(element)
