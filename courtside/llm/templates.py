"""A sandboxed language for chat templates, compiled to Python closures.

A template is text around one ``{% for message in messages %}`` loop. It may use ``{{ expression }}``,
``{% if %}`` with ``elif`` and ``else``, ``{% generation %}`` around text that counts towards the training loss,
``{# comments #}``, and a ``-`` just inside a tag delimiter to strip the adjacent whitespace.

Expressions support strings, integers, ``true``, ``false``, named constants, ``message.role``,
``message.content``, ``loop.index0``, ``loop.index``, ``loop.first``, ``loop.last``, ``loop.length``, the
operators below, ``a if test else b``, and the filters below. Calls, other attributes and nested loops are
not allowed, so a template cannot access Python objects and renders in time linear in the conversation length.
"""

import ast
import operator
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

Value = str | int | bool
Scope = Mapping[str, Value]
Emit = Callable[[str, bool], None]
Render = Callable[[Scope, Emit], None]


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature that the sandbox does not allow."""


_FILTERS = {
    "trim": lambda value: str(value).strip(),
    "upper": lambda value: str(value).upper(),
    "lower": lambda value: str(value).lower(),
    "capitalize": lambda value: str(value).capitalize(),
    "length": lambda value: len(str(value)),
}

# Binary operators, from lowest to highest precedence. `not`, `and`, `or` and `if` have lower precedence than all.
_OPERATORS = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda left, right: str(left) in str(right),
    },
    {"~": lambda left, right: f"{left}{right}", "+": operator.add, "-": operator.sub},
    {"%": lambda left, right: operator.index(left) % operator.index(right)},
)

_FIELDS = {
    "message": ("role", "content"),
    "loop": ("index0", "index", "first", "last", "length"),
}
_STRING_PATTERN = r"""'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*\""""
_TAG_PATTERN = re.compile(
    rf"\{{#.*?#\}}|\{{([{{%])(-?)((?>{_STRING_PATTERN}|.)*?)(-?)([}}%])\}}", re.DOTALL
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S")


@dataclass(frozen=True)
class Constant:
    value: Value


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable[..., Value]
    arguments: tuple["Node", ...]


@dataclass(frozen=True)
class Choice:
    test: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class Block:
    """A sequence of nodes rendered in order; ``generated`` marks their output as a training target in the loss mask."""

    nodes: tuple["Node", ...]
    generated: bool = False


Node = Constant | Field | Apply | Choice | Block


def _tokenize(source: str) -> list[str | Constant]:
    """Split a template into a ``Constant`` for each literal text, and the delimiters and inner tokens of each tag."""
    tokens, position, lstrip_next = [], 0, False
    for tag in [*_TAG_PATTERN.finditer(source), None]:
        text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError("a tag is not closed")
        open_delim, strip_before, body, strip_after, close_delim = (
            tag.groups() if tag else [None] * 5
        )
        text = text.lstrip() if lstrip_next else text
        tokens.append(Constant(text.rstrip() if strip_before else text))
        if open_delim:
            tokens += [
                "{" + open_delim,
                *_TOKEN_PATTERN.findall(body),
                close_delim + "}",
            ]
        position = tag.end() if tag else None
        lstrip_next = bool(strip_after)
    return tokens


class _Parser:
    """Recursive descent parser. Names are resolved at parse time, so any template that parses is sandboxed."""

    def __init__(self, source: str, constants: Scope):
        self.tokens = [*_tokenize(source), "{%", "the end"]
        self.position = 0
        self.constants = {"true": True, "false": False, **constants}
        self.objects: dict[str, tuple[str, ...]] = {}

    def take(self) -> str | Constant:
        self.position += 1
        return self.tokens[min(self.position, len(self.tokens)) - 1]

    def accept(self, *expected: str) -> bool:
        is_match = (
            tuple(self.tokens[self.position : self.position + len(expected)])
            == expected
        )
        self.position += is_match * len(expected)
        return is_match

    def expect(self, *expected: str) -> None:
        if not self.accept(*expected):
            actual = " ".join(
                map(str, self.tokens[self.position : self.position + len(expected)])
            )
            raise TemplateError(f"expected {' '.join(expected)} but found {actual}")

    def template(self) -> tuple[Block, Block, Block]:
        prologue = self.block()
        self.expect("{%", "for")
        self.objects = {self.take(): _FIELDS["message"], "loop": _FIELDS["loop"]}
        self.expect("in", "messages", "%}")
        loop_body = self.block()
        self.expect("{%", "endfor", "%}")
        self.objects = {}
        epilogue = self.block()
        self.expect("{%", "the end")
        return prologue, loop_body, epilogue

    def block(self, generated: bool = False) -> Block:
        nodes = []
        while True:
            if isinstance(self.tokens[self.position], Constant):
                nodes.append(self.take())
            elif self.accept("{{"):
                nodes.append(self.expression())
                self.expect("}}")
            elif self.accept("{%", "if"):
                nodes.append(self.branches())
                self.expect("{%", "endif", "%}")
            elif self.accept("{%", "generation", "%}"):
                nodes.append(self.block(generated=True))
                self.expect("{%", "endgeneration", "%}")
            else:
                return Block(tuple(nodes), generated)

    def branches(self) -> Choice:
        condition = self.expression()
        self.expect("%}")
        then_branch = self.block()
        if self.accept("{%", "elif"):
            return Choice(condition, then_branch, self.branches())
        return Choice(
            condition,
            then_branch,
            self.block() if self.accept("{%", "else", "%}") else Block(()),
        )

    def expression(self) -> Node:
        value = self.disjunction()
        if not self.accept("if"):
            return value
        condition = self.disjunction()
        return Choice(
            condition, value, self.expression() if self.accept("else") else Constant("")
        )

    def disjunction(self) -> Node:
        left = self.conjunction()
        return (
            Apply(lambda a, b: a or b, (left, self.disjunction()))
            if self.accept("or")
            else left
        )

    def conjunction(self) -> Node:
        left = self.negation()
        return (
            Apply(lambda a, b: a and b, (left, self.conjunction()))
            if self.accept("and")
            else left
        )

    def negation(self) -> Node:
        return (
            Apply(operator.not_, (self.negation(),))
            if self.accept("not")
            else self.binary(0)
        )

    def binary(self, precedence: int) -> Node:
        if precedence == len(_OPERATORS):
            return self.filtered()
        left = self.binary(precedence + 1)
        while self.tokens[self.position] in _OPERATORS[precedence]:
            left = Apply(
                _OPERATORS[precedence][self.take()], (left, self.binary(precedence + 1))
            )
        return left

    def filtered(self) -> Node:
        value = self.atom()
        while self.accept("|"):
            if (name := self.take()) not in _FILTERS:
                raise TemplateError(f"unknown filter {name}")
            value = Apply(_FILTERS[name], (value,))
        return value

    def atom(self) -> Node:
        token = self.take()
        if token == "(":
            inner = self.expression()
            self.expect(")")
            return inner
        if token in self.objects:
            for field in self.objects[token]:
                if self.accept(".", field) or any(
                    self.accept("[", quote + field + quote, "]") for quote in "'\""
                ):
                    return Field(field)
            raise TemplateError(f"{token} has only {', '.join(self.objects[token])}")
        if token in self.constants:
            return Constant(self.constants[token])
        if re.fullmatch(rf"{_STRING_PATTERN}|[0-9]+", token):
            return Constant(ast.literal_eval(token))
        raise TemplateError(f"unknown name or misplaced {token}")


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent literals."""
    match node:
        case Apply(function, arguments):
            arguments = tuple(map(fold, arguments))
            if all(isinstance(argument, Constant) for argument in arguments):
                return Constant(function(*[argument.value for argument in arguments]))
            return Apply(function, arguments)
        case Choice(condition, then_branch, else_branch):
            if isinstance(condition := fold(condition), Constant):
                return fold(then_branch if condition.value else else_branch)
            return Choice(condition, fold(then_branch), fold(else_branch))
        case Block(nodes, generated):
            merged = []
            for child in map(fold, nodes):
                for part in (
                    child.nodes
                    if isinstance(child, Block) and not child.generated
                    else [child]
                ):
                    if (
                        isinstance(part, Constant)
                        and merged
                        and isinstance(merged[-1], Constant)
                    ):
                        merged[-1] = Constant(f"{merged[-1].value}{part.value}")
                    elif part != Constant(""):
                        merged.append(part)
            return Block(tuple(merged), generated)
    return node


def _compile_evaluator(node: Node) -> Callable[[Scope], Value]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Field(name):
            return operator.itemgetter(name)
        case Apply(function, arguments):
            evaluators = [_compile_evaluator(argument) for argument in arguments]
            return lambda scope: function(*[evaluate(scope) for evaluate in evaluators])
    condition, then_branch, else_branch = map(
        _compile_evaluator, (node.test, node.then, node.otherwise)
    )
    return lambda scope: then_branch(scope) if condition(scope) else else_branch(scope)


def _compile_renderer(node: Node, generated: bool = False) -> Render:
    if isinstance(node, Choice):
        condition = _compile_evaluator(node.test)
        then_branch = _compile_renderer(node.then, generated)
        else_branch = _compile_renderer(node.otherwise, generated)
        return lambda scope, emit: (then_branch if condition(scope) else else_branch)(
            scope, emit
        )
    if not isinstance(node, Block):
        evaluate = _compile_evaluator(node)
        return lambda scope, emit: emit(str(evaluate(scope)), generated)
    renderers = [
        _compile_renderer(child, generated or node.generated) for child in node.nodes
    ]

    def render_block(scope: Scope, emit: Emit) -> None:
        for render in renderers:
            render(scope, emit)

    return render_block


def parse(source: str, constants: Scope) -> tuple[Node, Node, Node]:
    """Parse a template into constant-folded syntax trees for its prologue, loop body and epilogue."""
    try:
        return tuple(map(fold, _Parser(source, constants).template()))
    except (SyntaxError, TypeError, ZeroDivisionError, RecursionError) as error:
        raise TemplateError(str(error)) from error


def compile_template(source: str, constants: Scope) -> tuple[Render, Render, Render]:
    """Compile the prologue, loop body and epilogue to closures that call ``emit(text, generated)`` per fragment."""
    return tuple(map(_compile_renderer, parse(source, constants)))
