"""Chat templates: a small sandboxed template language compiled to Python closures.

A template is text with ``{{ expression }}``, ``{% if %}`` / ``{% elif %}`` / ``{% else %}`` /
``{% endif %}``, ``{% for name in expression %}`` / ``{% endfor %}``, comments ``{# #}`` and
``{% generation %}`` / ``{% endgeneration %}`` around what the model is to learn.
Expressions know strings, whole numbers, true, false, none, names, ``a.key``, ``==``,
``!=``, ``in``, ``not``, ``and``, ``or``, ``~`` (join) and ``value|filter``. They reach only
the values they are given and the filters named below; there are no calls or attributes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings that mark turns; texts that hold one get a backslash in front of it.
CONTROLS = ("[INST]", "[/INST]", "</s>", "[ROLE]", "[TEXT]", "[/TEXT]")

INSTRUCTION_TEMPLATE = """
{%- for m in messages -%}
  {%- if m.role == 'user' -%}[INST] {{ m.text|escape }} [/INST]
  {%- elif m.role == 'assistant' -%}{% generation %}{{ m.text|escape }}{% endgeneration %}</s>
  {%- else -%}[ROLE]{{ m.role|escape }}[TEXT]{{ m.text|escape }}[/TEXT]
  {%- endif -%}
{%- endfor -%}
"""

_CONTROL = re.compile("|".join(re.escape(c) for c in CONTROLS))
_ESCAPE = re.compile(rf"\\|{_CONTROL.pattern}")
_SCAN = re.compile(rf"\\.|{_CONTROL.pattern}", re.S)


def escape(text: str) -> str:
    """Put a backslash before every backslash and every control string."""
    return _ESCAPE.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


FILTERS: dict[str, Callable[[Any], Any]] = {
    "escape": lambda x: escape(_text(x)), "trim": lambda x: _text(x).strip(),
    "lower": lambda x: _text(x).lower(), "upper": lambda x: _text(x).upper(), "length": len,
}

OPERATORS: dict[str, Callable[[Any, Any], Any]] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": lambda a, b: a in b,
    "~": lambda a, b: _text(a) + _text(b),
}


def _text(value: Any) -> str:
    return "" if value is None else str(value)


@dataclass(frozen=True)
class Node:
    """A piece of the syntax tree; ``value`` is its literal, name, key or operator."""

    kind: str
    value: Any = None
    parts: tuple[Node, ...] = ()


class TemplateError(ValueError):
    """A template that can't be parsed."""


_TAG = re.compile(r"\{%-?\s*(.*?)\s*-?%\}|\{\{-?\s*(.*?)\s*-?\}\}|\{#.*?#\}", re.S)
_WORD = re.compile(r"\s*(?:('(?:\\.|[^'\\])*'|\"(?:\\.|[^\"\\])*\")|(\d+)|(\w+)|(==|!=|[~|.()]))", re.S)


class _Expression:
    """Recursive descent over the words of one expression."""

    def __init__(self, source: str):
        self.words, at = [], 0
        source = source.strip()
        while at < len(source):
            match = _WORD.match(source, at)
            if not match:
                raise TemplateError(f"unexpected {source[at:at + 20]!r}")
            self.words.append(match.groups())
            at = match.end()
        self.words.append((None,) * 4)

    def take(self, *wanted: str) -> str | None:
        _, _, name, sign = self.words[0]
        return (self.words.pop(0) and (name or sign)) if (name or sign) in wanted else None

    def parse(self) -> Node:
        node = self.either()
        if any(self.words[0]):
            raise TemplateError(f"unexpected {self.words[0]}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", None, (node, self.both()))
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", None, (node, self.negated()))
        return node

    def negated(self) -> Node:
        return Node("not", None, (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.joined()
        while sign := self.take("==", "!=", "in"):
            node = Node("operator", sign, (node, self.joined()))
        return node

    def joined(self) -> Node:
        node = self.filtered()
        while self.take("~"):
            node = Node("operator", "~", (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.atom()
        while sign := self.take(".", "|"):
            name = self.words.pop(0)[2]
            if name is None or (sign == "|" and name not in FILTERS):
                raise TemplateError(f"no filter or key {name!r}")
            node = Node("filter" if sign == "|" else "key", name, (node,))
        return node

    def atom(self) -> Node:
        quoted, number, name, sign = self.words.pop(0)
        if quoted is not None:
            return Node("constant", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), quoted[1:-1]))
        if number is not None:
            return Node("constant", int(number))
        if name is not None:
            literals = {"true": True, "false": False, "none": None}
            return Node("constant", literals[name]) if name in literals else Node("name", name)
        if sign == "(":
            node = self.either()
            if self.take(")"):
                return node
        raise TemplateError("expression ends too early")


def parse(source: str) -> Node:
    """The syntax tree of a template. ``{%-`` and ``-%}`` drop the blanks beside a tag."""
    tags, at = [], 0
    for match in _TAG.finditer(source):
        text = source[at:match.start()]
        tags += [("text", text.rstrip() if match[0][2:3] == "-" else text), match]
        at = match.end()
        if match[0][-3:-2] == "-":
            at += len(source[at:]) - len(source[at:].lstrip())
    tags.append(("text", source[at:]))

    def body(*ends: str) -> tuple[Node, str]:
        nodes = []
        while tags:
            tag = tags.pop(0)
            if isinstance(tag, tuple):
                nodes.append(Node("constant", tag[1]))
            elif tag[2] is not None:
                nodes.append(_Expression(tag[2]).parse())
            elif tag[1] is not None:
                word, _, rest = tag[1].partition(" ")
                if word in ends:
                    return Node("block", None, tuple(nodes)), tag[1]
                nodes.append(statement(word, rest))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return Node("block", None, tuple(nodes)), ""

    def statement(word: str, rest: str) -> Node:
        if word == "generation":
            return Node("generation", None, (body("endgeneration")[0],))
        if word == "for" and (match := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.S)):
            return Node("for", match[1], (_Expression(match[2]).parse(), body("endfor")[0]))
        if word == "if":
            then, end = body("elif", "else", "endif")
            if end.startswith("elif"):
                other = statement("if", end[4:])
            else:
                other = body("endif")[0] if end == "else" else Node("block")
            return Node("if", None, (_Expression(rest).parse(), then, other))
        raise TemplateError(f"unknown tag {word!r}")

    return body()[0]


def fold(node: Node) -> Node:
    """Work out what doesn't depend on the conversation and join neighbouring texts."""
    parts = tuple(fold(p) for p in node.parts)
    constant = bool(parts) and all(p.kind == "constant" for p in parts)
    values = [p.value for p in parts]
    if node.kind == "operator" and constant:
        return Node("constant", OPERATORS[node.value](*values))
    if node.kind == "filter" and constant:
        return Node("constant", FILTERS[node.value](*values))
    if node.kind == "not" and constant:
        return Node("constant", not values[0])
    if node.kind in ("and", "or") and parts[0].kind == "constant":
        return parts[1] if bool(values[0]) == (node.kind == "and") else parts[0]
    if node.kind == "if" and parts[0].kind == "constant":
        return parts[1] if values[0] else parts[2]
    if node.kind == "block":
        merged: list[Node] = []
        for part in (q for p in parts for q in (p.parts if p.kind == "block" else (p,))):
            if part.kind == "constant" and merged and merged[-1].kind == "constant":
                merged[-1] = Node("constant", _text(merged[-1].value) + _text(part.value))
            elif part.kind != "constant" or _text(part.value):
                merged.append(part)
        parts = tuple(merged)
    return replace(node, parts=parts)


def _value(node: Node) -> Callable[[dict], Any]:
    """A closure that works out an expression."""
    kind, value = node.kind, node.value
    parts = [_value(p) for p in node.parts]
    if kind == "constant":
        return lambda names: value
    if kind == "name":
        return lambda names: names.get(value)
    if kind == "key":
        return lambda names: found.get(value) if isinstance(found := parts[0](names), dict) else None
    if kind == "not":
        return lambda names: not parts[0](names)
    if kind == "and":
        return lambda names: parts[0](names) and parts[1](names)
    if kind == "or":
        return lambda names: parts[0](names) or parts[1](names)
    if kind == "filter":
        return lambda names, run=FILTERS[value]: run(parts[0](names))
    return lambda names, run=OPERATORS[value]: run(parts[0](names), parts[1](names))


class _Output:
    """Rendered text and the spans to learn, in code points."""

    def __init__(self):
        self.texts, self.size, self.spans = [], 0, []

    def add(self, text: str) -> None:
        self.texts.append(text)
        self.size += len(text)


def _writer(node: Node) -> Callable[[dict, _Output], None]:
    """A closure that renders a statement."""
    if node.kind == "block":
        steps = [_writer(p) for p in node.parts]

        def block(names: dict, out: _Output) -> None:
            for step in steps:
                step(names, out)
        return block
    if node.kind == "generation":
        inner = _writer(node.parts[0])

        def generation(names: dict, out: _Output) -> None:
            start = out.size
            inner(names, out)
            out.spans.append((start, out.size))
        return generation
    if node.kind == "for":
        items, inner = _value(node.parts[0]), _writer(node.parts[1])

        def loop(names: dict, out: _Output) -> None:
            for item in items(names) or ():
                inner(names | {node.value: item}, out)
        return loop
    if node.kind == "if":
        test, then, other = _value(node.parts[0]), _writer(node.parts[1]), _writer(node.parts[2])
        return lambda names, out: then(names, out) if test(names) else other(names, out)
    if node.kind == "constant":
        text = _text(node.value)
        return lambda names, out: out.add(text)
    value = _value(node)
    return lambda names, out: out.add(_text(value(names)))


def compile_template(source: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages (role, text) to the rendered text and its spans to learn."""
    write = _writer(fold(parse(source)))

    def render(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        write({"messages": messages}, out)
        return "".join(out.texts), out.spans

    return render


def formatted(turns: DataFrame, template: str = INSTRUCTION_TEMPLATE, id_col: str = "conv_id") -> DataFrame:
    """Render each conversation of (id_col, turn, role, text) rows.

    Returns the id column, formatted (text) and learned (spans of code points, end exclusive).
    Rows are ordered by turn, then role and text, null turns first; null roles and
    texts are empty. Repeated rows are turns of their own, rows with a null id form one
    conversation, and other columns are ignored.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template)
        for batch in batches:
            found = [run(messages) for messages in batch.column(1).to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in spans] for _, spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([text for text, _ in found], pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["id", "formatted", "learned"])

    kind = turns.schema[id_col].dataType.simpleString()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(turn)).alias("messages"))
            .mapInArrow(render, f"id {kind}, formatted string, learned array<struct<start: long, end: long>>")
            .withColumnRenamed("id", id_col))


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a text rendered with INSTRUCTION_TEMPLATE."""
    marks = [(m.start(), m.end(), m[0]) for m in _SCAN.finditer(text) if m[0][0] != "\\"]
    turns, at, k = [], 0, 0
    while at < len(text):
        start, end, mark = marks[k]
        if mark == "[INST]" and start == at:
            close = marks[k + 1]
            turns.append(("user", unescape(text[end + 1:close[0] - 1])))  # without the template's blanks
            at, k = close[1], k + 2
        elif mark == "[ROLE]" and start == at:
            middle, close = marks[k + 1:k + 3]
            turns.append((unescape(text[end:middle[0]]), unescape(text[middle[1]:close[0]])))
            at, k = close[1], k + 3
        else:
            turns.append(("assistant", unescape(text[at:start])))
            at, k = end, k + 1
    return turns


def read_back(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Turns and learned texts of conversations rendered by ``formatted``: id_col, turns, learned."""
    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            turns = [[{"role": r, "text": t} for r, t in read_turns(text)] for text in texts]
            learned = [[unescape(text[s["start"]:s["end"]]) for s in spans]
                       for text, spans in zip(texts, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                 pa.array(learned, pa.list_(pa.string())), pa.array([len(t) for t in texts], pa.int64())],
                ["id", "turns", "learned", "formatted_chars"])

    kind = conversations.schema[id_col].dataType.simpleString()
    return (conversations.select(id_col, "formatted", "learned")
            .mapInArrow(restore, f"id {kind}, turns array<struct<role: string, text: string>>, "
                                 "learned array<string>, formatted_chars long").withColumnRenamed("id", id_col))
