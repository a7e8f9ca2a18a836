"""A small sandboxed language for chat templates, compiled to Python closures.

    {{ expression }}   {# comment #}   {% if … %} {% elif … %} {% else %} {% endif %}
    {% for message in messages %} … {% endfor %}    exactly once, at the top level
    {% generation %} … {% endgeneration %}          text included in the loss mask

A dash inside a delimiter, as in ``{%- … -%}``, strips the adjacent whitespace. Expressions use
Python syntax: strings, integers, ``+``, ``%``, comparisons, ``in``, ``and``, ``or``, ``not``,
``a if b else c``, the supplied constants and functions, and ``VARIABLES`` inside the loop.

Template code is never passed to ``eval`` and has no attribute access, so it cannot reach any other
object. Because there is exactly one loop, each turn can also be rendered independently.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

VARIABLES = (
    "message.role",
    "message.content",
    "loop.index0",
    "loop.length",
    "loop.first",
    "loop.last",
)

_TAG_PATTERN = re.compile(
    r"""\{\#.*?\#\}
      | (?:\s*\{(?=.-)|\{) (?P<kind>[{%]) -?
        (?P<code>(?:'(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | [^'"])*?)
        (?:-[}%]\}\s*|[}%]\})""",
    re.DOTALL | re.VERBOSE,
)

_OPERATORS = {
    ast.Add: operator.add,
    # Integers only: %-formatting a string could allocate unbounded memory.
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses unsupported syntax."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Call:
    function: Callable
    arguments: tuple


@dataclass(frozen=True)
class Conditional:
    """An if/else node whose branches are either both expressions or both blocks."""

    condition: object
    then: object
    otherwise: object


@dataclass(frozen=True)
class Output:
    value: object
    generated: bool


@dataclass(frozen=True)
class Block:
    statements: tuple


Node = Constant | Variable | Call | Conditional | Output | Block

# A renderer appends text segments to a list, each flagged with whether it is in the loss mask.
Segments = list[tuple[str, bool]]
Renderer = Callable[[Mapping[str, object], Segments], object]


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """Yield ``(keyword, content)`` tokens, using pseudo-keywords for plain text and ``{{ }}``."""
    end = 0
    for tag in [*_TAG_PATTERN.finditer(source), None]:
        text = source[end : tag and tag.start()]
        if unclosed := re.search(r"\{[{%#]", text):
            raise TemplateError(f"{unclosed[0]} is never closed")
        yield "{text}", text
        if tag is None:
            yield "{end}", ""
        elif tag["kind"] == "{":
            yield "{value}", tag["code"]
        elif tag["kind"] == "%":
            yield re.fullmatch(r"\s*(\w*)(.*)", tag["code"], re.DOTALL).groups()
        end = tag and tag.end()


class _Parser:
    def __init__(self, source: str, names: Mapping[str, object]):
        self._tokens = _tokens(source)
        self._names = names
        self._variables = ()

    def template(self) -> tuple[Block, Block, Block]:
        """Parse the template into its prefix, loop body and suffix blocks."""
        prefix, _, header = self._block(False, "for")
        if header.split() != ["message", "in", "messages"]:
            raise TemplateError("the loop must be 'for message in messages'")
        self._variables = VARIABLES
        loop_body, *_ = self._block(False, "endfor")
        self._variables = ()
        return prefix, loop_body, self._block(False, "{end}")[0]

    def _block(self, generated: bool, *terminators: str) -> tuple[Block, str, str]:
        statements = []
        for keyword, content in self._tokens:
            if keyword in terminators:
                return Block(tuple(statements)), keyword, content
            elif keyword == "{text}":
                statements.append(Output(Constant(content), generated))
            elif keyword == "{value}":
                statements.append(Output(self._expression(content), generated))
            elif keyword == "generation":
                statements.append(self._block(True, "endgeneration")[0])
            elif keyword == "if":
                statements.append(self._branches(content, generated))
            else:
                break
        raise TemplateError(f"expected {' or '.join(terminators)}, found {keyword}")

    def _branches(self, condition: str, generated: bool) -> Conditional:
        then, keyword, content = self._block(generated, "elif", "else", "endif")
        if keyword == "elif":
            otherwise = self._branches(content, generated)
        else:
            otherwise = (
                self._block(generated, "endif")[0] if keyword == "else" else Block(())
            )
        return Conditional(self._expression(condition), then, otherwise)

    def _expression(self, code: str) -> Node:
        try:
            return self._allowed(ast.parse(f"({code}\n)", mode="eval").body)
        except SyntaxError as exc:
            raise TemplateError(f"not an expression: {code.strip()}") from exc

    def _allowed(self, node: ast.expr) -> Node:
        def build_call(function: Callable, *arguments: ast.expr) -> Call:
            return Call(function, tuple(map(self._allowed, arguments)))

        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name(name) if name in self._names and not callable(
                self._names[name]
            ):
                return Constant(self._names[name])
            case ast.Attribute() if ast.unparse(node) in self._variables:
                return Variable(ast.unparse(node))
            case ast.Call(ast.Name(name), arguments, []) if callable(
                self._names.get(name)
            ):
                return build_call(self._names[name], *arguments)
            case ast.Tuple([_, *_] as items) | ast.List(items):
                return build_call(lambda *values: values, *items)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return build_call(_OPERATORS[type(op)], left, right)
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return build_call(_OPERATORS[type(op)], operand)
            case ast.BoolOp(op, [first, *others]):
                value = self._allowed(first)
                rest = self._allowed(
                    ast.BoolOp(op, others) if others[1:] else others[0]
                )
                return Conditional(
                    value,
                    *((rest, value) if isinstance(op, ast.And) else (value, rest)),
                )
            case ast.IfExp(condition, then, otherwise):
                return Conditional(*map(self._allowed, (condition, then, otherwise)))
        raise TemplateError(f"not allowed here: {ast.unparse(node)}")


def parse(source: str, names: Mapping[str, object]) -> tuple[Block, Block, Block]:
    """Parse a template into syntax trees for its prefix, loop body and suffix."""
    return _Parser(source, names).template()


def _flatten_statements(statements: Iterator[Node]) -> Block:
    """Flatten nested blocks, dropping empty text and merging adjacent text with the same mask."""
    flattened = []
    for statement in statements:
        for node in (
            statement.statements if isinstance(statement, Block) else [statement]
        ):
            match flattened[-1:], node:
                case _, Output(Constant("")):
                    pass
                case [Output(Constant(left), mask)], Output(
                    Constant(right), next_mask
                ) if (mask == next_mask):
                    flattened[-1] = Output(Constant(f"{left}{right}"), mask)
                case _:
                    flattened.append(node)
    return Block(tuple(flattened))


def fold(node: Node) -> Node:
    """Apply constant folding: evaluate every subtree that does not depend on a variable."""
    match node:
        case Call(function, arguments):
            arguments = tuple(map(fold, arguments))
            if all(isinstance(arg, Constant) for arg in arguments):
                return Constant(function(*(arg.value for arg in arguments)))
            return Call(function, arguments)
        case Conditional(condition, then, otherwise):
            condition = fold(condition)
            if isinstance(condition, Constant):
                return fold(then if condition.value else otherwise)
            return Conditional(condition, fold(then), fold(otherwise))
        case Output(value, generated):
            return Output(fold(value), generated)
        case Block(statements):
            return _flatten_statements(map(fold, statements))
    return node


def generate(node: Node) -> Renderer:
    """Compile a syntax tree to a closure, so rendering does not traverse the tree again."""
    match node:
        case Constant(value):
            return lambda scope, out: value
        case Variable(name):
            return lambda scope, out: scope[name]
        case Call(function, arguments):
            arg_fns = tuple(map(generate, arguments))
            return lambda scope, out: function(
                *[arg_fn(scope, out) for arg_fn in arg_fns]
            )
        case Conditional():
            condition, then, otherwise = map(
                generate, (node.condition, node.then, node.otherwise)
            )
            return lambda scope, out: (then if condition(scope, out) else otherwise)(
                scope, out
            )
        case Output(value, generated):
            value_fn = generate(value)
            return lambda scope, out: out.append((str(value_fn(scope, out)), generated))
        case Block(statements):
            renderers = tuple(map(generate, statements))
            return lambda scope, out: [render(scope, out) for render in renderers]


def compile_template(
    source: str, **names: object
) -> Callable[[str, str, int, int], Segments]:
    """Compile a template to a function ``(role, content, index, n_turns) -> segments``.

    Text before the loop is rendered with the first turn, and text after it with the last turn.
    ``names`` supplies the constants and pure functions available to the template.
    """
    prefix, loop_body, suffix = parse(source, names)
    prefix_if_first = Conditional(Variable("loop.first"), prefix, Block(()))
    suffix_if_last = Conditional(Variable("loop.last"), suffix, Block(()))
    render = generate(fold(Block((prefix_if_first, loop_body, suffix_if_last))))

    def render_turn(role: str, content: str, index: int, n_turns: int) -> Segments:
        values = (role, content, index, n_turns, index == 0, index == n_turns - 1)
        segments = []
        render(dict(zip(VARIABLES, values, strict=True)), segments)
        return segments

    return render_turn
