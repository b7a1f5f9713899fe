"""A small, sandboxed template language for chat formats.

    {{ expression }}                                       writes a value
    {% if e %} ... {% elif e %} ... {% else %} ... {% endif %}
    {% for name in e %} ... {% endfor %}                    also sets first and last
    {% generation %} ... {% endgeneration %}                marks what a model should learn to write

Expressions know texts, numbers, true, false, none, names, fields (message.role), + == !=
and or not, brackets, and the filters given to `compile_template`. A template can reach
nothing but the values it is given: fields are keys of dictionaries, never attributes.

A template is parsed into a syntax tree, constant parts of the tree are computed once,
and the rest becomes nested Python closures.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_SYMBOL = re.compile(r"\s*(?:(?P<text>'[^']*'|\"[^\"]*\")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[+.|()]))")
_WORDS = {"true": True, "false": False, "none": None}


@dataclass
class Const:
    value: object


@dataclass
class Name:
    name: str


@dataclass
class Call:
    """A function of other expressions; `lazy` ones get closures instead of values."""

    function: Callable
    parts: list
    lazy: bool = False


@dataclass
class Write:
    value: object


@dataclass
class If:
    test: object
    then: list
    otherwise: list


@dataclass
class For:
    name: str
    values: object
    body: list


@dataclass
class Generation:
    body: list


@dataclass
class Output:
    """The text written so far, and the spans of it under a generation mark."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _field(value: object, key: str) -> object:
    if not isinstance(value, dict):
        raise TypeError(f"only dictionaries have fields; {key} was asked of {type(value).__name__}")
    return value.get(key)


class _Expression:
    """Recursive descent, from the loosest operator to the tightest."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.symbols, self.filters, at = [], filters, 0
        while source[at:].strip():
            if not (m := _SYMBOL.match(source, at)):
                raise SyntaxError(f"cannot read {source[at:].strip()!r}")
            self.symbols.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()

    def take(self, *values: str) -> str | None:
        if self.symbols and self.symbols[0][0] != "text" and self.symbols[0][1] in values:
            return self.symbols.pop(0)[1]
        return None

    def whole(self) -> object:
        found = self.either()
        if self.symbols:
            raise SyntaxError(f"unexpected {self.symbols[0][1]!r}")
        return found

    def either(self) -> object:
        left = self.both()
        while self.take("or"):
            left = Call(lambda a, b: a() or b(), [left, self.both()], lazy=True)
        return left

    def both(self) -> object:
        left = self.negated()
        while self.take("and"):
            left = Call(lambda a, b: a() and b(), [left, self.negated()], lazy=True)
        return left

    def negated(self) -> object:
        return Call(lambda a: not a, [self.negated()]) if self.take("not") else self.compared()

    def compared(self) -> object:
        left = self.added()
        while sign := self.take("==", "!="):
            left = Call((lambda a, b: a == b) if sign == "==" else (lambda a, b: a != b), [left, self.added()])
        return left

    def added(self) -> object:
        left = self.filtered()
        while self.take("+"):
            left = Call(lambda a, b: a + b, [left, self.filtered()])
        return left

    def filtered(self) -> object:
        value = self.single()
        while sign := self.take(".", "|"):
            kind, name = self.symbols.pop(0) if self.symbols else ("", "the end")
            if kind != "name" or (sign == "|" and name not in self.filters):
                raise SyntaxError(f"unknown field or filter {name!r}")
            value = Call(self.filters[name], [value]) if sign == "|" else Call(_field, [value, Const(name)])
        return value

    def single(self) -> object:
        if self.take("("):
            inner = self.either()
            if not self.take(")"):
                raise SyntaxError("a bracket is not closed")
            return inner
        kind, symbol = self.symbols.pop(0) if self.symbols else ("", "the end")
        if kind == "text":
            return Const(symbol[1:-1])
        if kind == "number":
            return Const(int(symbol))
        if kind == "name":
            return Const(_WORDS[symbol]) if symbol in _WORDS else Name(symbol)
        raise SyntaxError(f"unexpected {symbol!r}")


def parse(source: str, filters: dict[str, Callable]) -> list:
    """The template's syntax tree: a list of Write, If, For and Generation nodes."""
    pieces, at = [], 0
    for tag in _TAG.finditer(source):
        pieces += [("write", Const(source[at : tag.start()]))] if tag.start() > at else []
        pieces.append(("write", _Expression(tag[1], filters).whole()) if tag[1] is not None else ("tag", tag[2].strip()))
        at = tag.end()
    pieces += [("write", Const(source[at:]))] if at < len(source) else []

    def body(*ends: str) -> tuple[list, str]:
        nodes = []
        while pieces:
            kind, value = pieces.pop(0)
            if kind == "write":
                nodes.append(Write(value))
                continue
            word, _, rest = value.partition(" ")
            if word in ends:
                return nodes, value
            if word == "if":
                nodes.append(branch(rest))
            elif word == "for" and (m := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)):
                nodes.append(For(m[1], _Expression(m[2], filters).whole(), body("endfor")[0]))
            elif word == "generation":
                nodes.append(Generation(body("endgeneration")[0]))
            else:
                raise SyntaxError(f"unexpected tag {value!r}")
        if ends:
            raise SyntaxError(f"{ends[-1]} is missing")
        return nodes, ""

    def branch(test: str) -> If:
        then, end = body("elif", "else", "endif")
        if end.startswith("elif"):
            otherwise = [branch(end[4:])]
        else:
            otherwise = body("endif")[0] if end == "else" else []
        return If(_Expression(test, filters).whole(), then, otherwise)

    return body()[0]


def _fold_value(e: object) -> object:
    if not isinstance(e, Call):
        return e
    parts = [_fold_value(p) for p in e.parts]
    if all(isinstance(p, Const) for p in parts):
        return Const(e.function(*((lambda v=p.value: v) if e.lazy else p.value for p in parts)))
    return Call(e.function, parts, e.lazy)


def fold(nodes: list) -> list:
    """The tree with constant expressions computed, decided branches chosen and fixed texts joined."""
    done: list = []
    for node in nodes:
        if isinstance(node, If):
            test = _fold_value(node.test)
            new = fold(node.then if test.value else node.otherwise) if isinstance(test, Const) else [If(test, fold(node.then), fold(node.otherwise))]
        elif isinstance(node, For):
            new = [For(node.name, _fold_value(node.values), fold(node.body))]
        elif isinstance(node, Generation):
            new = [Generation(fold(node.body))]
        else:
            value = _fold_value(node.value)
            new = [Write(Const(_text(value.value)) if isinstance(value, Const) else value)]
        for n in new:
            fixed = [isinstance(x, Write) and isinstance(x.value, Const) for x in (n, *done[-1:])]
            if len(fixed) == 2 and all(fixed):
                done[-1] = Write(Const(done[-1].value.value + n.value.value))
            else:
                done.append(n)
    return done


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _value(e: object) -> Callable[[dict], object]:
    if isinstance(e, Const):
        return lambda names: e.value
    if isinstance(e, Name):
        return lambda names: names.get(e.name)
    function, parts = e.function, [_value(p) for p in e.parts]
    if e.lazy:
        return lambda names: function(*((lambda p=p: p(names)) for p in parts))
    return lambda names: function(*(p(names) for p in parts))


def _closure(nodes: list) -> Callable[[dict, Output], None]:
    steps = []
    for node in nodes:
        if isinstance(node, Write):
            steps.append(lambda names, out, value=_value(node.value): out.write(_text(value(names))))
        elif isinstance(node, If):
            steps.append(lambda names, out, test=_value(node.test), then=_closure(node.then), otherwise=_closure(node.otherwise):
                         (then if test(names) else otherwise)(names, out))
        elif isinstance(node, For):
            def loop(names, out, name=node.name, values=_value(node.values), body=_closure(node.body)):
                items = list(values(names) or ())
                for i, item in enumerate(items):
                    body(names | {name: item, "first": i == 0, "last": i == len(items) - 1}, out)
            steps.append(loop)
        else:
            def marked(names, out, body=_closure(node.body)):
                start = out.length
                body(names, out)
                out.spans.append((start, out.length))
            steps.append(marked)

    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return run


def compile_template(source: str, filters: dict[str, Callable] | None = None) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's names that returns the text and the (start, end) spans
    to learn, in characters. A missing name or field is none, and none is written as nothing."""
    run = _closure(fold(parse(source, filters or {})))

    def render(**names: object) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(names, out)
        return "".join(out.parts), out.spans

    return render
