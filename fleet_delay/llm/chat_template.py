"""A small sandboxed template language for chat formats, compiled to closures.

    {{ expression }}                     output
    {% if expression %} {% else %} {% endif %}
    {% generation %} {% endgeneration %} text that a model learns to write

Expressions are names, fields (``message.role``), strings, ``==``, ``!=``, ``and``,
``or``, ``not``, ``+`` and the filters ``| trim``, ``| upper``, ``| lower``, ``| escape``.  Nothing
else can be reached from a template.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

Scope = dict[str, Any]
Piece = tuple[str, bool]  # text, and whether a model learns to write it
Node = tuple  # (kind, ...), see the parser

_PARTS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKENS = re.compile(r"""\s*(?:(?P<text>'[^']*'|"[^"]*")|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[+|().]))""")


class TemplateError(ValueError):
    """The template is not of this language."""


class _Expression:
    """Reads one expression into a tree: operators bind as in Python."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, str]] = []
        at, source = 0, source.strip()
        while at < len(source):
            match = _TOKENS.match(source, at)
            if not match:
                raise TemplateError(f"unexpected {source[at:]!r}")
            self.tokens.append((match.lastgroup or "", match[match.lastgroup or 0]))
            at = match.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][1] in wanted and self.tokens[self.at][0] != "text":
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def whole(self) -> Node:
        node = self.binary(0)
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def binary(self, level: int) -> Node:
        levels = (("or",), ("and",), ("==", "!="), ("+",))
        if level == len(levels):
            return self.filtered()
        # "not" takes in the whole comparison that follows it.
        if levels[level] == ("==", "!=") and self.take("not"):
            return ("filter", "not", self.binary(level))
        node = self.binary(level + 1)
        while sign := self.take(*levels[level]):
            node = ("binary", sign, node, self.binary(level + 1))
        return node

    def filtered(self) -> Node:
        node = self.atom()
        while self.take("|"):
            node = ("filter", self.next("name"), node)
        return node

    def next(self, kind: str) -> str:
        if self.at >= len(self.tokens) or self.tokens[self.at][0] != kind:
            raise TemplateError(f"a {kind} is missing")
        self.at += 1
        return self.tokens[self.at - 1][1]

    def atom(self) -> Node:
        if self.take("("):
            node = self.binary(0)
            if not self.take(")"):
                raise TemplateError("a closing bracket is missing")
            return node
        if self.at < len(self.tokens) and self.tokens[self.at][0] == "text":
            return ("constant", self.next("text")[1:-1].replace("\\n", "\n"))
        node = ("name", self.next("name"))
        while self.take("."):
            node = ("field", node, self.next("name"))
        return node


def parse(source: str) -> list[Node]:
    """The template as a list of nodes, blocks holding lists of their own."""
    stack: list[tuple[Node | None, list[Node]]] = [(None, [])]
    for part in _PARTS.split(source):
        if part.startswith("{{"):
            stack[-1][1].append(("output", _Expression(part[2:-2]).whole()))
        elif part.startswith("{%"):
            word, _, rest = part[2:-2].strip().partition(" ")
            if word == "if":
                stack.append((("if", _Expression(rest).whole()), []))
            elif word == "generation":
                stack.append((("generation",), []))
            elif word == "else" and stack[-1][0] and stack[-1][0][0] == "if":
                opened, body = stack.pop()
                stack.append((("else", opened[1], body), []))
            elif word in ("endif", "endgeneration") and stack[-1][0]:
                opened, body = stack.pop()
                if (opened[0] == "generation") != (word == "endgeneration"):
                    raise TemplateError(f"{word} does not fit {opened[0]}")
                if opened[0] == "generation":
                    stack[-1][1].append(("generation", body))
                else:
                    yes, no = (opened[2], body) if opened[0] == "else" else (body, [])
                    stack[-1][1].append(("if", opened[1], yes, no))
            else:
                raise TemplateError(f"unexpected {word!r}")
        elif part:
            stack[-1][1].append(("output", ("constant", part)))
    if len(stack) > 1:
        raise TemplateError("a block is not closed")
    return stack[0][1]


class Template:
    """A compiled template, called with the names it may read."""

    def __init__(self, source: str, escape: Callable[[str], str] = str):
        self.filters: dict[str, Callable] = {
            "trim": str.strip, "upper": str.upper, "lower": str.lower, "escape": escape, "not": lambda value: not value,
        }
        self.body = self._block(parse(source), learned=False)

    def __call__(self, **scope: Any) -> list[Piece]:
        found: list[Piece] = []
        self.body(scope, found)
        return found

    def _block(self, nodes: list[Node], learned: bool) -> Callable[[Scope, list[Piece]], None]:
        steps: list[Callable[[Scope, list[Piece]], None]] = []
        constant = ""
        for node in [*nodes, ("end",)]:
            value = self._fold(node[1]) if node[0] == "output" else None
            if value is not None and value[0] == "constant":
                constant += str(value[1])
                continue
            if constant:
                steps.append(lambda scope, found, piece=(constant, learned): found.append(piece))
                constant = ""
            if value is not None:
                steps.append(lambda scope, found, get=self._value(value): found.append((str(get(scope)), learned)))
            elif node[0] == "generation":
                steps.append(self._block(node[1], learned=True))
            elif node[0] == "if":
                test = self._fold(node[1])
                yes, no = self._block(node[2], learned), self._block(node[3], learned)
                if test[0] == "constant":
                    steps.append(yes if test[1] else no)
                else:
                    steps.append(
                        lambda scope, found, get=self._value(test), yes=yes, no=no: (yes if get(scope) else no)(scope, found)
                    )

        def run(scope: Scope, found: list[Piece]) -> None:
            for step in steps:
                step(scope, found)

        return run

    def _fold(self, node: Node) -> Node:
        """The expression with constant parts replaced by their value."""
        if node[0] in ("constant", "name"):
            return node
        parts = [self._fold(part) if isinstance(part, tuple) else part for part in node[1:]]
        folded = (node[0], *parts)
        if node[0] != "field" and all(part[0] == "constant" for part in parts if isinstance(part, tuple)):
            return ("constant", self._value(folded)({}))
        return folded

    def _value(self, node: Node) -> Callable[[Scope], Any]:
        kind = node[0]
        if kind == "constant":
            return lambda scope: node[1]
        if kind == "name":
            return lambda scope: scope.get(node[1], "")
        if kind == "field":
            inner = self._value(node[1])

            def field(scope: Scope) -> Any:
                holder = inner(scope)
                return holder.get(node[2], "") if isinstance(holder, dict) else ""

            return field
        if kind == "filter":
            if node[1] not in self.filters:
                raise TemplateError(f"there is no filter {node[1]!r}")
            change, inner = self.filters[node[1]], self._value(node[2])
            return lambda scope: change(inner(scope))
        left, right = self._value(node[2]), self._value(node[3])
        return {
            "or": lambda scope: left(scope) or right(scope),
            "and": lambda scope: left(scope) and right(scope),
            "==": lambda scope: left(scope) == right(scope),
            "!=": lambda scope: left(scope) != right(scope),
            "+": lambda scope: left(scope) + right(scope),
        }[node[1]]
