"""Conversations as training text, by compiled templates.

A template mixes text with ``{{ expression }}``, ``{% for x in y %}``, ``{% if %}`` with ``elif``
and ``else``, and ``{% generation %}``, which marks what a model should learn to write. Expressions
know names, attributes, literals, comparisons, ``and``, ``or``, ``not``, ``+`` and filters
(``text | escape``), and nothing that could call or reach into Python. The compiler builds a syntax
tree, folds what is constant, and turns the rest into closures. These yield text piece by piece and
read messages one by one, so the length of a conversation doesn't matter for memory.
"""

from __future__ import annotations

import ast
import hashlib
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that steer this format or others; inside texts they are escaped.
CONTROL = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]")
TURNS_TEMPLATE = (
    "<s>{% for message in messages %}" + TURN + "{{ message.role | escape }}" + TEXT
    + "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    + "{% else %}{{ message.text | escape }}{% endif %}" + END + "{% endfor %}</s>"
)
#: Characters after which a formatted conversation goes on in another row.
PIECE_CHARS = 1_000_000

CONTROL_START = re.compile("|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL))


def escape(text: str) -> str:
    """The text with backslashes doubled and one put behind the first character of each control string."""
    return CONTROL_START.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"\\(\\?)", r"\1", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}
COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.Gt: operator.gt, ast.LtE: operator.le, ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}


@dataclass(frozen=True)
class Constant:
    """An expression whose value is known when the template is compiled."""

    value: object

    def __call__(self, names: dict) -> object:
        return self.value


def fold(function: Callable, *parts: Callable) -> Callable:
    """A closure that applies ``function`` to the parts' values, or the value itself if all parts are constant."""
    if all(isinstance(p, Constant) for p in parts):
        return Constant(function(*(p.value for p in parts)))
    return lambda names: function(*(p(names) for p in parts))


def compile_expression(source: str) -> Callable[[dict], object]:
    """A closure for an expression; anything outside the language raises ValueError."""

    def build(node: ast.AST) -> Callable:
        match node:
            case ast.Constant(value=str() | int() | float() | None):
                return Constant(node.value)
            case ast.Name(id=name):
                return lambda names: names[name]
            case ast.Attribute(value=of, attr=key) | ast.Subscript(value=of, slice=ast.Constant(value=str(key))):
                return fold(lambda x: x[key], build(of))
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
                return fold(FILTERS[name], build(left))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return fold(operator.add, build(left), build(right))
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARE:
                return fold(COMPARE[type(op)], build(left), build(right))
            case ast.UnaryOp(op=ast.Not(), operand=operand):
                return fold(operator.not_, build(operand))
            case ast.BoolOp(op=op, values=[first, *others]):
                parts, want = [build(first), *map(build, others)], isinstance(op, ast.Or)
                if all(isinstance(p, Constant) for p in parts):
                    return Constant(any(p.value for p in parts) if want else all(p.value for p in parts))
                return lambda names: any(p(names) for p in parts) if want else all(p(names) for p in parts)
        raise ValueError(f"not allowed in a template: {source}")

    try:
        return build(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as e:
        raise ValueError(f"not an expression: {source}") from e


Pieces = Iterator[tuple[str, bool]]
Node = tuple  # ("text", str) | ("value", closure) | ("if", [(condition, nodes)]) | ("for", name, closure, nodes) | ("generation", nodes)


def parse(template: str) -> list[Node]:
    """The syntax tree of a template, with neighbouring constant text joined and constant branches decided."""
    parts = iter(re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.DOTALL))

    def block(*ends: str) -> tuple[list[Node], str]:
        nodes: list[Node] = []

        def text(value: str) -> None:
            if nodes and nodes[-1][0] == "text":
                nodes[-1] = ("text", nodes[-1][1] + value)
            elif value:
                nodes.append(("text", value))

        for part in parts:
            if part.startswith("{{"):
                value = compile_expression(part[2:-2])
                if isinstance(value, Constant):
                    text(str(value.value))
                else:
                    nodes.append(("value", value))
            elif part.startswith("{%"):
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return nodes, f"{word} {rest}"
                if word == "generation":
                    nodes.append(("generation", block("endgeneration")[0]))
                elif word == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.DOTALL)):
                    nodes.append(("for", m[1], compile_expression(m[2]), block("endfor")[0]))
                elif word == "if":
                    branches, condition = [], compile_expression(rest)
                    while condition:
                        inner, end = block("elif", "else", "endif")
                        branches.append((condition, inner))
                        kind, _, rest = end.partition(" ")
                        condition = {"elif": lambda: compile_expression(rest), "else": lambda: Constant(True), "endif": lambda: None}[kind]()
                    branches = [b for b in branches if not isinstance(b[0], Constant) or b[0].value]
                    if branches and isinstance(branches[0][0], Constant):
                        for node in branches[0][1]:
                            text(node[1]) if node[0] == "text" else nodes.append(node)
                    elif branches:
                        nodes.append(("if", branches))
                else:
                    raise ValueError(f"unknown or misplaced tag: {part}")
            else:
                text(part)
        if ends:
            raise ValueError(f"missing {ends[-1]}")
        return nodes, ""

    return block()[0]


def generate(nodes: list[Node], learn: bool = False) -> Callable[[dict], Pieces]:
    """A closure that yields the text of the nodes in pieces, each with whether it is to be learned."""

    def one(node: Node) -> Callable[[dict], Pieces]:
        kind, *rest = node
        if kind == "text":
            constant = [(rest[0], learn)]
            return lambda names: constant
        if kind == "value":
            return lambda names: [(str(rest[0](names)), learn)]
        if kind == "generation":
            return generate(rest[0], True)
        if kind == "if":
            branches = [(condition, generate(inner, learn)) for condition, inner in rest[0]]
            return lambda names: next((inner(names) for condition, inner in branches if condition(names)), ())
        name, items, body = rest[0], rest[1], generate(rest[2], learn)

        def loop(names: dict) -> Pieces:
            for i, item in enumerate(items(names)):
                yield from body({**names, name: item, "loop": {"index": i + 1, "index0": i, "first": i == 0}})

        return loop

    steps = [one(node) for node in nodes]

    def run(names: dict) -> Pieces:
        for step in steps:
            yield from step(names)

    return run


def compile_template(template: str) -> Callable[[dict], Pieces]:
    """A renderer: from names to pieces of text, each with whether a model should learn to write it."""
    return generate(parse(template))


FORMATTED = "conv_id long, piece long, text string, loss array<struct<start: long, end: long>>"


def format_conversations(turns: DataFrame, template: str = TURNS_TEMPLATE, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Render conversations given as rows ``(conv_id, turn, role, text)``.

    Returns ``(conv_id, piece, text, loss)``: mostly one row for each conversation, more for one of
    over ``piece_chars`` characters; pieces follow each other within a partition. ``loss`` has the
    character ranges of the piece to learn. Turns are ordered by ``turn``, ties by role and text,
    nulls first. Null roles and texts count as empty; rows without ``conv_id`` form one
    conversation. A conversation is read as a stream, never held as a whole.
    """
    ordered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    compile_template(template)  # a faulty template fails here, not on the executors

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = compile_template(template)
        rows = (row for b in batches for row in zip(b["conv_id"].astype("Int64"), b["role"], b["text"]))
        done: list[tuple] = []
        waiting = 0
        for conv, group in groupby(rows, key=lambda row: None if row[0] is pd.NA else int(row[0])):
            piece, parts, loss, size = 0, [], [], 0
            for text, learn in run({"messages": ({"role": r, "text": t} for _, r, t in group)}):
                if learn and text:
                    loss.append({"start": size, "end": size + len(text)})
                parts.append(text)
                size += len(text)
                if size >= piece_chars:
                    yield _frame([*done, (conv, piece, "".join(parts), loss)])
                    piece, parts, loss, size, done, waiting = piece + 1, [], [], 0, [], 0
            done.append((conv, piece, "".join(parts), loss))
            waiting += size
            if waiting >= piece_chars:
                yield _frame(done)
                done, waiting = [], 0
        yield _frame(done)

    return ordered.select("conv_id", "role", "text").mapInPandas(render, FORMATTED)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["conv_id", "piece", "text", "loss"])
    return frame.astype({"conv_id": "Int64", "piece": "int64"})


ONE_TURN = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def read_turns(pieces: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a conversation that the standard template formatted."""
    rest = ""
    for piece in pieces:
        rest += piece
        end = 0
        for m in ONE_TURN.finditer(rest):
            yield unescape(m[1]), unescape(m[2])
            end = m.end()
        rest = rest[end:]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with the standard template and digest what reads back from the result.

    Per conversation: turns, SHA-256 over role and text of each, characters to learn and their
    SHA-256 (without escapes), and characters in all. A digest runs over a conversation from start
    to end, so each one is read by one task, as a stream.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for b in batches for row in zip(b["conv_id"].astype("Int64"), b["text"], b["loss"]))
        out = []
        for conv, group in groupby(rows, key=lambda row: None if row[0] is pd.NA else int(row[0])):
            all_turns, learned, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

            def pieces(group=group, learned=learned, counts=counts) -> Iterator[str]:
                for _, text, loss in group:
                    for span in loss:
                        part = unescape(text[span["start"]:span["end"]])
                        learned.update(part.encode())
                        counts[1] += len(part)
                    counts[2] += len(text)
                    yield text

            for role, text in read_turns(pieces()):
                all_turns.update(f"{role}\n{text}\n".encode())
                counts[0] += 1
            out.append((conv, counts[0], all_turns.hexdigest(), counts[1], learned.hexdigest(), counts[2]))
            if len(out) == 10_000:
                yield pd.DataFrame(out, columns=names).astype({"conv_id": "Int64"})
                out = []
        yield pd.DataFrame(out, columns=names).astype({"conv_id": "Int64"})

    names = [x.split()[0] for x in schema.split(", ")]
    return format_conversations(turns).mapInPandas(digest, schema)
