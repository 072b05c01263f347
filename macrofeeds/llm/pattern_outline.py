"""Parse a Java regex into an outline: a simplified AST of what a match must contain, in order.

An outline over-approximates its pattern: it may accept more strings, but never fewer. Constructs
that match one of many characters therefore become `WILDCARD_NODE`, as does any whole pattern that
contains unsupported syntax.
"""

import math
import re
from collections.abc import Iterator

# A node is a (kind, value) tuple: "character" holds a literal, "choice" holds a list of branches
# (each a list of nodes), and "repeat" holds (min count, max count, node).
Node = tuple[str, object]
WILDCARD_NODE = ("anything", None)
EMPTY_NODE = ("choice", [[]])

_TOKEN_PATTERN = re.compile(
    r"""
      (?P<empty> [$^] | \\[AbBzZ] | \(\?[ims-]+\) )
    | (?P<lookaround> \(\?<?[=!] )
    | (?P<group> \( (?: \?[ims-]*: | \?> | \?<\w+> | (?!\?) ) )
    | (?P<end> \) )
    | (?P<bar> \| )
    | (?P<set> \[ \^?+ (?: [^\[\]\\] | \\[^Qc] )+ \] )
    | (?P<repeat> (?: [?*+] | \{ [0-9]+ (?:,[0-9]*)? \} ) ) [?+]?
    | (?P<many> \. | \\[dDhHsSvVwWR] | \\[pP]\{\w+\} )
    | (?P<coded> \\[fnrt] | \\x[0-9A-Fa-f]{2} | \\u[0-9A-Fa-f]{4} )
    | (?P<plain> \\[^0-9A-Za-z] | [^\\\[{(] )
    | (?P<unknown> . )
    """,
    re.VERBOSE | re.DOTALL,
)
_QUANTIFIER_RANGES = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}


def _parse_character(token: re.Match) -> Node:
    if token.lastgroup == "coded":
        return "character", token[0].encode().decode("unicode_escape")
    return ("character", token[0][-1]) if token.lastgroup == "plain" else WILDCARD_NODE


def _parse_character_class(class_body: str) -> Node:
    if class_body.startswith("^") or "-" in class_body[1:-1] or "&&" in class_body:
        return WILDCARD_NODE
    return "choice", [
        [_parse_character(token)] for token in _TOKEN_PATTERN.finditer(class_body)
    ]


def _parse_quantifier(quantifier: str, node: Node) -> Node:
    bounds = _QUANTIFIER_RANGES.get(quantifier, quantifier)[1:-1].split(",")
    return "repeat", (int(bounds[0]), int(bounds[-1]) if bounds[-1] else math.inf, node)


def _parse_group(tokens: Iterator[re.Match]) -> Node:
    branches: list[list[Node]] = [[]]
    for token in tokens:
        nodes = branches[-1]
        match token.lastgroup:
            case "end":
                break
            case "bar":
                branches.append([])
            case "group":
                nodes.append(_parse_group(tokens))
            case "lookaround":
                _parse_group(tokens)
                nodes.append(EMPTY_NODE)
            case "empty":
                nodes.append(EMPTY_NODE)
            case "set":
                nodes.append(_parse_character_class(token[0][1:-1]))
            case "repeat" if nodes and nodes[-1][0] != "repeat":
                nodes.append(_parse_quantifier(token["repeat"], nodes.pop()))
            case _:
                nodes.append(_parse_character(token))
    return "choice", branches


def parse_outline(pattern: str) -> Node:
    """Parse a pattern into its outline. The pattern is assumed valid; validation is left to Spark."""
    tokens = list(_TOKEN_PATTERN.finditer(pattern))
    is_supported = all(token.lastgroup != "unknown" for token in tokens)
    return _parse_group(iter(tokens)) if is_supported else WILDCARD_NODE
