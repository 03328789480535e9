"""A small, sandboxed template language for conversations, compiled to Python closures.

    text                              emitted verbatim
    {{ expression }}                  emits the value; conversation data is escaped
    {% for message in messages %}     exactly one, at the top level, closed by {% endfor %}
    {% if ... %} {% elif ... %} {% else %} {% endif %}
    {% generation %} ... {% endgeneration %}      marks the text covered by the loss mask
    {# comment #}                     a minus just inside any delimiter strips the whitespace outside it

Expressions support literals, template constants, `message.role`, `message.text`, `loop.index0`, `loop.index`,
`loop.first`, `loop.last` and `loop.length`, the operators + - % == != < <= > >= in, not, and, or, `a if c else b`, and
the functions trim, upper and lower. All names are resolved at parse time, so a template cannot access anything else.
Rendering time is linear in the conversation length.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

_TAG_PATTERN = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}|\{#.*?#\}|(\{[{%#])", re.DOTALL)
_WHITESPACE_CONTROL_PATTERN = re.compile(r"\s*(\{[{%#])-|-([}%#]\})\s*")
_FUNCTIONS = {"trim": str.strip, "upper": str.upper, "lower": str.lower}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % right if right else 0,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda left, right: left in right,
    ast.NotIn: lambda left, right: left not in right,
}
_MESSAGE_FIELDS = {
    "role": operator.attrgetter("role"),
    "text": operator.attrgetter("text"),
}
_LOOP_FIELDS = {
    "index0": operator.attrgetter("number"),
    "index": lambda turn: turn.number + 1,
    "first": lambda turn: turn.number == 0,
    "last": lambda turn: turn.number + 1 == turn.of,
    "length": operator.attrgetter("of"),
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


class Turn(NamedTuple):
    """A message with its zero-based index (`number`) and the conversation's total turn count (`of`)."""

    role: str
    text: str
    number: int
    of: int


class Constant(NamedTuple):
    value: object


class Field(NamedTuple):
    read: Callable[[Turn], object]


class Call(NamedTuple):
    function: Callable
    arguments: tuple


class Conditional(NamedTuple):
    """A node that selects between two expressions or two blocks."""

    test: tuple
    then: tuple
    otherwise: tuple


class Block(NamedTuple):
    """A sequence of nodes rendered in order."""

    nodes: tuple
    is_generation: bool = False


_SAMPLE_TURN = Turn("role", "text", 1, 3)


def _translate_expression(node: ast.expr, scope: Mapping[str, tuple]) -> tuple:
    """Translate a Python expression AST into template nodes, rejecting unsupported syntax."""

    def translate_all(*nodes: ast.expr) -> tuple:
        return tuple(_translate_expression(child, scope) for child in nodes)

    match node:
        case ast.Constant(str() | int() as value):
            return Constant(value)
        case ast.Name() | ast.Attribute() if ast.unparse(node) in scope:
            return scope[ast.unparse(node)]
        case ast.Call(ast.Name(function), [argument], []) if function in _FUNCTIONS:
            return Call(_FUNCTIONS[function], translate_all(argument))
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in _OPERATORS
        ):
            return Call(_OPERATORS[type(op)], translate_all(left, right))
        case ast.UnaryOp(ast.Not(), operand):
            return Call(operator.not_, translate_all(operand))
        case ast.Tuple(items) | ast.List(items):
            return Call(lambda *values: values, translate_all(*items))
        case ast.BoolOp(ast.And(), terms):
            return reduce(
                lambda acc, term: Conditional(term, acc, term),
                reversed(translate_all(*terms)),
            )
        case ast.BoolOp(ast.Or(), terms):
            return reduce(
                lambda acc, term: Conditional(term, term, acc),
                reversed(translate_all(*terms)),
            )
        case ast.IfExp(test, then, otherwise):
            return Conditional(*translate_all(test, then, otherwise))
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


class _Parser:
    """Recursive descent parser for a template's literal text, output expressions and statements."""

    def __init__(self, source: str, constants: Mapping[str, object]):
        self._tokens = self._split(_WHITESPACE_CONTROL_PATTERN.sub(r"\1\2", source))
        self._names = {
            name: Constant(value)
            for name, value in {"true": True, "false": False, **constants}.items()
        }

    @staticmethod
    def _split(source: str) -> Iterator[tuple[str, str]]:
        position = 0
        for tag in _TAG_PATTERN.finditer(source):
            yield "<text>", source[position : tag.start()]
            position, (output, statement, unclosed) = tag.end(), tag.groups()
            if unclosed:
                raise TemplateError(f"{unclosed} is not closed")
            if output is not None:
                yield "<output>", output
            elif statement is not None:
                yield re.fullmatch(r"\s*(\w*)(.*)", statement, re.DOTALL).groups()
        yield from [("<text>", source[position:]), ("<end>", "")]

    def template(self) -> tuple[Block, Block, Block]:
        """Parse the template into its prefix, loop body and suffix blocks."""
        prefix, _, header = self._block("for")
        if not (loop_match := re.fullmatch(r"\s+(\w+)\s+in\s+messages\s*", header)):
            raise TemplateError("the loop must read: for NAME in messages")
        outer_scope = self._names
        fields_by_var = {loop_match[1]: _MESSAGE_FIELDS, "loop": _LOOP_FIELDS}
        self._names = outer_scope | {
            f"{var}.{name}": Field(getter)
            for var in fields_by_var
            for name, getter in fields_by_var[var].items()
        }
        body = self._block("endfor")[0]
        self._names = outer_scope
        return prefix, body, self._block("<end>")[0]

    def _block(self, *end_tags: str) -> tuple[Block, str, str]:
        nodes = []
        while (token := next(self._tokens))[0] not in end_tags:
            match token:
                case "<text>", text:
                    nodes.append(Constant(text))
                case "<output>", source:
                    nodes.append(self._value(source))
                case "if", test:
                    nodes.append(self._conditional(test))
                case "generation", _:
                    nodes.append(
                        Block(self._block("endgeneration")[0].nodes, is_generation=True)
                    )
                case unexpected_tag, _:
                    raise TemplateError(
                        f"expected {' or '.join(end_tags)}, found {unexpected_tag}"
                    )
        return Block(tuple(nodes)), *token

    def _conditional(self, test: str) -> Conditional:
        then, end_tag, elif_test = self._block("elif", "else", "endif")
        if end_tag == "elif":
            return Conditional(self._value(test), then, self._conditional(elif_test))
        return Conditional(
            self._value(test),
            then,
            self._block("endif")[0] if end_tag == "else" else Block(()),
        )

    def _value(self, source: str) -> tuple:
        try:
            return _translate_expression(
                ast.parse(f"({source})", mode="eval").body, self._names
            )
        except SyntaxError as error:
            raise TemplateError(f"not an expression: {source.strip()}") from error


def _fold_constants(node: tuple) -> tuple:
    """Evaluate constant subexpressions and remove unreachable branches."""
    match node:
        case Call(function, arguments):
            node = Call(function, tuple(map(_fold_constants, arguments)))
            try:
                value = _compile_evaluator(node)(_SAMPLE_TURN)
            except TypeError as error:
                raise TemplateError(str(error)) from error
            return (
                Constant(value)
                if all(isinstance(part, Constant) for part in node.arguments)
                else node
            )
        case Conditional(test, then, otherwise):
            test = _fold_constants(test)
            then = _fold_constants(then)
            otherwise = _fold_constants(otherwise)
            return (
                (then if test.value else otherwise)
                if isinstance(test, Constant)
                else Conditional(test, then, otherwise)
            )
        case Block(nodes, is_generation):
            merged = []
            for part in (
                part
                for child in nodes
                for part in _flatten_outputs(_fold_constants(child))
            ):
                if (
                    merged
                    and isinstance(part, Constant)
                    and isinstance(merged[-1], Constant)
                ):
                    part = Constant(merged.pop().value + part.value)
                merged.append(part)
            return Block(tuple(merged), is_generation)
    return node


def _flatten_outputs(node: tuple) -> Iterable[tuple]:
    """Flatten a constant-folded node into output nodes, separating template literals from values that need escaping."""
    match node:
        case Constant(value):
            return [Constant(str(value))] if value != "" else []
        case Call(operator.add, (left, right)) if isinstance(
            _compile_evaluator(node)(_SAMPLE_TURN), str
        ):
            return [*_flatten_outputs(left), *_flatten_outputs(right)]
        case Conditional(test, then, otherwise):
            return [
                Conditional(
                    test,
                    Block(tuple(_flatten_outputs(then))),
                    Block(tuple(_flatten_outputs(otherwise))),
                )
            ]
        case Block(nodes, False):
            return nodes
    return [node]


def _compile_evaluator(node: tuple) -> Callable[[Turn], object]:
    match node:
        case Constant(value):
            return lambda turn: value
        case Field(getter):
            return getter
        case Call(function, arguments):
            evaluators = [_compile_evaluator(argument) for argument in arguments]
            return lambda turn: function(*[evaluate(turn) for evaluate in evaluators])
    test, then, otherwise = map(_compile_evaluator, node)
    return lambda turn: then(turn) if test(turn) else otherwise(turn)


def _compile_renderer(
    node: tuple, escape: Callable[[str], str], in_generation: bool = False
) -> Callable[[Turn], list]:
    """Compile a node into a closure that renders a turn as (text, in_generation) pairs."""
    match node:
        case Constant(text):
            return lambda turn: [(text, in_generation)]
        case Conditional(test, then, otherwise):
            test, then, otherwise = _compile_evaluator(test), *(
                _compile_renderer(branch, escape, in_generation)
                for branch in (then, otherwise)
            )
            return lambda turn: then(turn) if test(turn) else otherwise(turn)
        case Block(nodes, is_generation):
            renderers = [
                _compile_renderer(child, escape, in_generation or is_generation)
                for child in nodes
            ]
            return lambda turn: [
                segment for render in renderers for segment in render(turn)
            ]
    evaluate = _compile_evaluator(node)
    return lambda turn: [(escape(str(evaluate(turn))), in_generation)]


def unescape(text: str) -> str:
    """Undo `ChatTemplate.escape`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


class ChatTemplate:
    """A compiled chat template, configured by `constants`. Only the template itself may emit `control_tokens`.

    Any two conversation values must be separated by a delimiter, or their concatenation could form a control token.
    """

    def __init__(
        self, source: str, control_tokens: Iterable[str], **constants: str | int
    ):
        control_tokens = list(control_tokens)
        if any(len(token) < 2 or "\\" in token for token in control_tokens):
            raise TemplateError(
                "a control string needs two characters or more, and no backslash"
            )
        escape_patterns = (
            f"(?<={re.escape(token[0])})(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        self._breaks = re.compile("|".join([r"(?=\\)", *escape_patterns]))
        self._needs_breaks = re.compile(
            "|".join(map(re.escape, ["\\", *control_tokens]))
        )
        self.tree = tuple(map(_fold_constants, _Parser(source, constants).template()))
        self._before, self._each_turn, self._after = (
            _compile_renderer(block, self.escape) for block in self.tree
        )

    def escape(self, text: str) -> str:
        """Double each backslash and insert one after the first character of each control token."""
        return (
            self._breaks.sub(r"\\", text) if self._needs_breaks.search(text) else text
        )

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Render consecutive turns, returning the text and its generation spans as end-exclusive code point offsets.

        The template's prefix is emitted with a conversation's first turn and its suffix with the last, so separately
        rendered parts concatenate to the full conversation.
        """
        segments = []
        for turn in turns:
            segments += self._before(turn) if turn.number == 0 else []
            segments += self._each_turn(turn)
            segments += self._after(turn) if turn.number + 1 == turn.of else []
        spans, position = [], 0
        for text, in_generation in segments:
            if in_generation and text:
                start = (
                    spans.pop()[0] if spans and spans[-1][1] == position else position
                )
                spans.append((start, position + len(text)))
            position += len(text)
        return "".join(text for text, _ in segments), spans
