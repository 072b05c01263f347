"""Declarative selectors that locate elements in an HTML page and extract data from them."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from xml.etree.ElementTree import Element

from macrofeeds.operators.markup import plain_text, rendered_text

_SPAN_RE = re.compile(r"0*([1-9][0-9]{0,2}|1000)")
_STEP_INDEX_RE = re.compile(r"\[\d+\]")


@dataclass(frozen=True)
class ByTag:
    """Locate elements by tag and, optionally, by class.

    A single class matches any element that has it. Multiple classes must equal the element's full
    class list.
    """

    tag: str
    classes: str = ""

    def __str__(self) -> str:
        return f"{self.tag}.{self.classes}" if self.classes else self.tag

    def find(self, document: Element) -> Iterator[Element]:
        required_classes = self.classes.split()
        for element in document.iter(self.tag):
            classes = element.get("class", "").split()
            if (
                not required_classes
                or classes == required_classes
                or self.classes in classes
            ):
                yield element


@dataclass(frozen=True)
class ByPath:
    """Locate elements by XPath child steps such as 'div[2]/p', from the root or an element id."""

    path: str
    under_id: str | None = None

    def __str__(self) -> str:
        return f'//*[@id="{self.under_id}"]/{self.path}' if self.under_id else self.path

    @property
    def tag(self) -> str:
        return self.path.rpartition("/")[2].partition("[")[0]

    def find(self, document: Element) -> Iterator[Element]:
        matches = [document]
        if self.under_id:
            matches = [
                element
                for element in document.iter()
                if element.get("id") == self.under_id
            ]
        for step in self.path.strip("/").split("/"):
            tag, _, position = step.removesuffix("]").partition("[")
            child_slice = (
                slice(int(position) - 1, int(position)) if position else slice(None)
            )
            matches = [
                child
                for parent in matches
                for child in parent.findall(tag)[child_slice]
            ]
        return iter(matches)


def parse_locator(locator: str) -> ByTag | ByPath:
    """Parse a locator string, either an absolute path or 'tag.classes'."""
    return ByPath(locator) if locator.startswith("/") else ByTag(*locator.split(".", 1))


@dataclass(frozen=True)
class Elements:
    """Extract the rendered or plain text of each match, and the attribute named by `link`."""

    where: ByTag | ByPath
    plain: bool = False
    link: str = "href"

    schema = "array<struct<text:string,link:string>>"

    def read(self, document: Element) -> list[tuple]:
        get_text = plain_text if self.plain else rendered_text
        return [
            (get_text(element), element.get(self.link))
            for element in self.where.find(document)
        ]


@dataclass(frozen=True)
class Tables:
    """Extract each matching table's caption, and its head, body and foot as rows of cells.

    If `caption` is set, tables with any other caption are skipped before their cells are read.
    """

    where: ByTag | ByPath = ByTag("table")
    caption: str | None = None

    cell_schema = "text:string,strong_text:string"

    @property
    def schema(self) -> str:
        section_schema = f"array<array<struct<{self.cell_schema}>>>"
        return f"array<struct<caption:string,head:{section_schema},body:{section_schema},foot:{section_schema}>>"

    def read(self, document: Element) -> list[tuple]:
        captioned_tables = (
            (_child_text(table, "caption"), table)
            for table in self.where.find(document)
        )
        return [
            (
                caption,
                *(
                    self.cells(table.findall(f"{s}/tr"))
                    for s in ("thead", "tbody", "tfoot")
                ),
            )
            for caption, table in captioned_tables
            if self.caption in (None, caption)
        ]

    def cells(self, rows: list[Element]) -> list[list[tuple]]:
        return [
            [(rendered_text(c), _child_text(c, "strong")) for c in row] for row in rows
        ]


class SpannedTables(Tables):
    """Extract tables with each cell's starting grid column, row span and column span."""

    cell_schema = "text:string,first_col:int,n_rows:int,n_cols:int"

    def cells(self, rows: list[Element]) -> list[list[tuple]]:
        next_free_row: Counter[int] = Counter()
        cells_by_row: list[list[tuple]] = [[] for _ in rows]
        for row_pos, row in enumerate(rows):
            column = 0
            for cell in row:
                while next_free_row[column] > row_pos:
                    column += 1
                rowspan = min(_parse_span(cell, "rowspan"), len(rows) - row_pos)
                colspan = _parse_span(cell, "colspan")
                for spanned_col in range(column, column + colspan):
                    next_free_row[spanned_col] = max(
                        next_free_row[spanned_col], row_pos + rowspan
                    )
                cells_by_row[row_pos].append(
                    (rendered_text(cell), column, rowspan, colspan)
                )
        return cells_by_row


@dataclass(frozen=True)
class CandidateElements:
    """Extract candidate targets for the `place` locator whose link or text matches the `form` regex.

    Candidates are the innermost elements with the locator's tag, plus all leaf elements unless the
    tag is a table, link or image. Peers are candidates with the same classes and the same path,
    ignoring positional indexes.
    """

    place: ByTag | ByPath
    form: str = ""

    schema = (
        "array<struct<tag:string,path:string,classes:string,text:string,link:string,"
        "found:boolean,peer_pos:int,n_peers:int>>"
    )

    def read(self, document: Element) -> list[tuple]:
        tag = self.place.tag
        located = set(self.place.find(document))
        matches_pattern = re.compile(self.form).search
        include_leaves = tag not in ("table", "a", "img")
        xpath_builder = _XPathBuilder(document)
        candidates = []
        peer_counts = Counter()
        for element in document.iter(None if include_leaves else tag):
            if len(element) and (
                element.tag != tag or list(islice(element.iter(tag), 1, 2))
            ):
                continue
            text = rendered_text(element)
            link = element.get("href", element.get("src"))
            if matches_pattern(link or text):
                path = xpath_builder.of(element)
                classes = " ".join(element.get("class", "").split())
                peer_key = _STEP_INDEX_RE.sub("", path), classes
                fields = element.tag, path, classes, text, link, element in located
                candidates.append((*fields, peer_counts[peer_key], peer_key))
                peer_counts[peer_key] += 1
        return [(*fields, peer_counts[peer_key]) for *fields, peer_key in candidates]


Selector = Elements | Tables | CandidateElements


class _XPathBuilder:
    """Build absolute XPaths, lazily indexing only the children of each requested element's ancestors."""

    def __init__(self, document: Element) -> None:
        self._parents = {
            child: parent for parent in filter(len, document.iter()) for child in parent
        }
        self._steps: dict[Element, str] = {}

    def of(self, element: Element) -> str:
        steps = []
        while (parent := self._parents.get(element)) is not None:
            if element not in self._steps:
                tag_counts: dict[str, int] = {}
                for child in parent:
                    tag_counts[child.tag] = position = tag_counts.get(child.tag, 0) + 1
                    self._steps[child] = f"/{child.tag}[{position}]"
            steps.append(self._steps[element])
            element = parent
        return "".join(reversed(steps))


def _child_text(element: Element, tag: str) -> str | None:
    child = element.find(tag)
    return None if child is None else rendered_text(child)


def _parse_span(cell: Element, attribute: str) -> int:
    match = attribute in cell.attrib and _SPAN_RE.fullmatch(
        cell.attrib[attribute].strip()
    )
    return int(match[1]) if match else 1
