"""A minimal DOM built on the standard library's HTML parser, sufficient for the sample pages."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

VOID = {"br", "img", "input", "link", "meta"}
LINE_BREAK_TAGS = {
    "br",
    "p",
    "div",
    "li",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "caption",
    "td",
    "th",
}
PARAGRAPH_CLOSING_TAGS = {
    "p",
    "div",
    "ul",
    "table",
    "article",
    "aside",
    "footer",
    "section",
    "h1",
    "h2",
}
PARENT_TAGS = {
    "li": ["ul"],
    "td": ["tr"],
    "th": ["tr"],
    "tr": ["tbody", "thead", "tfoot", "table"],
    **dict.fromkeys(["caption", "thead", "tbody", "tfoot"], ["table"]),
}


@dataclass
class Node:
    tag: str
    attributes: dict = field(default_factory=dict)
    content: list = field(default_factory=list)

    def children(self, *tags: str) -> list["Node"]:
        return [
            n
            for n in self.content
            if isinstance(n, Node) and (not tags or n.tag in tags)
        ]

    def descendants(self, tag: str | None = None) -> Iterator["Node"]:
        for child in self.children():
            if tag in (None, child.tag):
                yield child
            yield from child.descendants(tag)

    def classed(self, tag: str, class_name: str) -> list["Node"]:
        def matches(classes: list[str]) -> bool:
            return (
                " ".join(classes) == class_name
                if " " in class_name
                else class_name in classes
            )

        return [
            n
            for n in self.descendants(tag)
            if matches(n.attributes.get("class", "").split())
        ]

    def at(self, path: str, root_id: str | None = None) -> list["Node"]:
        nodes = (
            [n for n in self.descendants() if n.attributes.get("id") == root_id]
            if root_id
            else [self]
        )
        for tag, position in re.findall(r"([\w-]+)(?:\[(\d+)\])?", path):
            child_slice = (
                slice(int(position) - 1, int(position)) if position else slice(None)
            )
            nodes = [
                child for node in nodes for child in node.children(tag)[child_slice]
            ]
        return nodes

    def rows(self, section: str) -> list[list["Node"]]:
        return [row.children("td", "th") for row in self.at(f"t{section}/tr")]

    def joined(self, separator: str) -> str:
        if self.tag in ("script", "style"):
            return ""
        inner = "".join(
            n if isinstance(n, str) else n.joined(separator) for n in self.content
        )
        return (
            f"{separator}{inner}{separator}" if self.tag in LINE_BREAK_TAGS else inner
        )

    @property
    def plain(self) -> str:
        return self.joined("")

    @property
    def text(self) -> str:
        lines = (
            " ".join(line.split()) for line in self.joined("<edge>").split("<edge>")
        )
        return "\n".join(filter(None, lines))

    def child_text(self, tag: str) -> str | None:
        return next((child.text for child in self.children(tag)), None)


class _DomBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.stack = [Node("document")]

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in PARAGRAPH_CLOSING_TAGS:
            self.handle_endtag("p")
        while self.stack[-1].tag not in PARENT_TAGS.get(tag, [self.stack[-1].tag]):
            self.stack.pop()
        if (tag, self.stack[-1].tag) == ("tr", "table"):
            self.handle_starttag("tbody", [])
        node = Node(tag, {name: value or "" for name, value in attributes})
        self.stack[-1].content.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_endtag(self, tag: str) -> None:
        depths = [depth for depth, node in enumerate(self.stack) if node.tag == tag]
        if depths:
            del self.stack[depths[-1] :]

    def handle_data(self, data: str) -> None:
        self.stack[-1].content.append(data)


@cache
def tree(page: str | None) -> Node:
    builder = _DomBuilder()
    builder.feed(page or "")
    builder.close()
    return builder.stack[0]
