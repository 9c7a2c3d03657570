"""Compile chat templates, written in a sandboxed subset of the Jinja syntax, to Python closures.

The source is parsed into a syntax tree, expressions that do not depend on the conversation are
constant-folded, and each remaining node is compiled to a closure. The supported syntax is `{{ value }}`,
`{# comments #}`, `-` for whitespace control, and the `if`/`elif`/`else`, `for`, `set` and `generation`
blocks. A `generation` block marks the text that a model is trained to produce.

A template can only read the lists, mappings and strings passed to it and call the functions listed here.
It cannot access Python object attributes, and loops only iterate over supplied values. Undefined values
evaluate to `none`, which renders as an empty string.
"""

import ast
import json
import operator
import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, groupby
from typing import Any, NamedTuple, NoReturn
from urllib.parse import quote

CONTROL_PREFIX = "<|"


class TemplateError(ValueError):
    """Raised when a template is malformed or rejects the input conversation."""


class Node(NamedTuple):
    """A syntax tree node. `value` is a constant, a variable name or a function, depending on `kind`."""

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


class PartialList(NamedTuple):
    """A chunk of a list that is too large to hold in memory.

    `items` starts at index `offset`; `length` and `first` describe the full list. A template may iterate over
    it once and read its length and first item. Text before the loop is rendered only for the first chunk and
    text after it only for the last, so concatenating the outputs gives the full result.
    """

    items: list
    offset: int
    length: int
    first: Any


class RenderOutput:
    """Accumulates the rendered `text` and the [start, stop) character `spans` of its `generation` blocks."""

    def __init__(self, muted: bool):
        self.parts, self.spans, self.size = [], [], 0
        self.muted = muted
        self.generating = False
        self.excerpt_seen = False

    @property
    def text(self) -> str:
        return "".join(self.parts)

    def write(self, text: str) -> None:
        if text and not self.muted:
            start, self.size = self.size, self.size + len(text)
            self.parts.append(text)
            if self.generating:
                extends_last_span = self.spans and self.spans[-1][1] == start
                self.spans.append(
                    (self.spans.pop()[0] if extends_last_span else start, self.size)
                )


def compile_template(
    source: str, constants: Mapping[str, Any] | None = None
) -> Callable[..., RenderOutput]:
    """Compile `source` to a function that takes variables as keyword arguments and returns a `RenderOutput`.

    `constants` holds the variables known at compile time.
    """
    constants, tree = dict(constants or {}), parse(source)
    assigned = set(_assigned_names(tree))
    run = _compile_node(
        fold_constants(
            tree,
            {name: value for name, value in constants.items() if name not in assigned},
        )
    )

    def render(**variables: Any) -> RenderOutput:
        out = RenderOutput(
            muted=any(
                isinstance(value, PartialList) and value.offset
                for value in variables.values()
            )
        )
        try:
            run(constants | variables, out)
        except (TypeError, ArithmeticError) as error:
            raise TemplateError(
                f"The template does not fit its values: {error}"
            ) from error
        return out

    return render


def escape_controls(text: str, prefix: str = CONTROL_PREFIX) -> str:
    """Insert a backslash after the first character of each control `prefix`, including already escaped ones."""
    return re.sub(
        rf"{re.escape(prefix[0])}(?=\\*{re.escape(prefix[1:])})", r"\g<0>\\", text
    )


def unescape_controls(text: str, prefix: str = CONTROL_PREFIX) -> str:
    return re.sub(
        rf"({re.escape(prefix[0])})\\(?=\\*{re.escape(prefix[1:])})", r"\1", text
    )


def _require_complete(value: Any) -> Any:
    if isinstance(value, PartialList):
        _raise_template_error(
            "This template needs a whole conversation at once; allow more turns per segment."
        )
    return value


def _to_text(value: Any) -> str:
    return "" if value is None else str(_require_complete(value))


def _length(value: Any) -> int:
    return value.length if isinstance(value, PartialList) else len(value)


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, PartialList) and key == 0:
        return container.first
    try:
        return (
            container[key]
            if type(_require_complete(container)) in (dict, list, str)
            else None
        )
    except (LookupError, TypeError):
        return None


def _raise_template_error(message: str) -> NoReturn:
    raise TemplateError(message)


FILTERS = {
    "trim": lambda value: _to_text(value).strip(),
    "upper": lambda value: _to_text(value).upper(),
    "lower": lambda value: _to_text(value).lower(),
    "capitalize": lambda value: _to_text(value).capitalize(),
    "replace": lambda value, old, new: _to_text(value).replace(old, new),
    "urlencode": lambda value: quote(_to_text(value), safe=""),
    "escape_controls": lambda value, prefix=CONTROL_PREFIX: escape_controls(
        _to_text(value), prefix
    ),
    "join": lambda values, separator="": _to_text(separator).join(
        map(_to_text, values)
    ),
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "default": lambda value, fallback: fallback if value is None else value,
    "length": _length,
}
TESTS = {
    "defined": lambda value: value is not None,
    "none": lambda value: value is None,
    "string": lambda value: isinstance(value, str),
}
# Binary operators, from lowest to highest precedence.
OPERATORS = [
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda value, values: value in values,
        "not in": lambda value, values: value not in values,
    },
    {"+": operator.add, "-": operator.sub},
    {"~": lambda left, right: _to_text(left) + _to_text(right)},
    {"%": lambda left, right: divmod(left, right)[1], "//": operator.floordiv},
]
_KEYWORD_VALUES = {"true": True, "false": False, "none": None}

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG = re.compile(
    rf"\{{#(-?).*?(-?)#\}}|\{{([{{%])(-?)((?:{_STRING}|[^'\"])*?)(-?)([}}%])\}}",
    re.DOTALL,
)
_TOKEN = re.compile(rf"{_STRING}|not in\b|\w+|[=!<>]=|//|\S", re.DOTALL)


def parse(source: str) -> Node:
    """Parse a template into a syntax tree."""
    return _Parser(source).block(None)[0]


def _tokenize(source: str) -> Iterator[str | Node]:
    """Yield the tokens of each tag, including its delimiters, and a print node for literal text between tags."""

    def make_text_node(text: str, strip_start: bool, strip_end: bool) -> Node:
        if opening := re.search(r"\{[{%#]", text):
            _raise_template_error(
                f"A tag is not closed: {text[opening.start() :][:30]!r}"
            )
        text = text.lstrip() if strip_start else text
        return Node(
            "print", children=(Node("constant", text.rstrip() if strip_end else text),)
        )

    position, strip_next = 0, False
    for tag in _TAG.finditer(source):
        (
            comment_strip_before,
            comment_strip_after,
            opening,
            strip_before,
            body,
            strip_after,
            closing,
        ) = tag.groups()
        yield make_text_node(
            source[position : tag.start()],
            strip_next,
            bool(strip_before or comment_strip_before),
        )
        if opening:
            yield from ["{" + opening, *_TOKEN.findall(body), closing + "}"]
        position = tag.end()
        strip_next = bool(strip_after or comment_strip_after)
    yield make_text_node(source[position:], strip_next, False)


class _Parser:
    def __init__(self, source: str):
        self.tokens = deque(_tokenize(source))

    def accept(self, *expected: str) -> str | None:
        return (
            self.tokens.popleft()
            if self.tokens and self.tokens[0] in expected
            else None
        )

    def expect(self, *expected: str) -> str:
        return self.accept(*expected) or _raise_template_error(
            f"Expected {' or '.join(expected)}, found {self.tokens[0]!r}."
        )

    def name(self) -> str:
        name = self.tokens.popleft()
        return (
            name
            if name.isidentifier()
            else _raise_template_error(f"Expected a name, found {name!r}.")
        )

    def block(self, *end_tags: str | None) -> tuple[Node, str | None]:
        """Parse statements up to one of `end_tags` and return the block and that tag. None means end of input."""
        statements, end_tag = [], None
        while self.tokens and not end_tag:
            if self.accept("{{"):
                statements.append(Node("print", children=(self.expression(),)))
                self.expect("}}")
            elif not self.accept("{%"):
                statements.append(self.tokens.popleft())
            elif not (end_tag := self.accept(*end_tags)):
                statements.append(
                    self.statement(self.expect("if", "for", "set", "generation"))
                )
                self.expect("%}")
        if end_tag not in end_tags:
            _raise_template_error(f"The template ends before {end_tags[-1]}.")
        return Node("block", children=tuple(statements)), end_tag

    def body(self, *end_tags: str) -> tuple[Node, str]:
        self.expect("%}")
        return self.block(*end_tags)

    def statement(self, keyword: str) -> Node:
        if keyword == "generation":
            return Node("generation", children=(self.body("endgeneration")[0],))
        if keyword in ("set", "for"):
            name = self.name()
            self.expect("=" if keyword == "set" else "in")
            value = self.expression()
            return Node(
                keyword,
                name,
                (value,) if keyword == "set" else (value, self.body("endfor")[0]),
            )
        if keyword in ("if", "elif"):
            condition, (then_branch, end_tag) = self.expression(), self.body(
                "elif", "else", "endif"
            )
            return Node(
                "choice", children=(condition, then_branch, self.statement(end_tag))
            )
        return self.body("endif")[0] if keyword == "else" else Node("block")

    def expression(self) -> Node:
        value = self.logic("or")
        if not self.accept("if"):
            return value
        condition = self.logic("or")
        return Node(
            "choice",
            children=(
                condition,
                value,
                self.expression() if self.accept("else") else Node("constant"),
            ),
        )

    def logic(self, keyword: str) -> Node:
        left = self.logic("and") if keyword == "or" else self.negation()
        return (
            Node(keyword, children=(left, self.logic(keyword)))
            if self.accept(keyword)
            else left
        )

    def negation(self) -> Node:
        return (
            Node("apply", operator.not_, (self.negation(),))
            if self.accept("not")
            else self.binary(0)
        )

    def binary(self, precedence: int) -> Node:
        if precedence == len(OPERATORS):
            return (
                Node("apply", operator.neg, (self.binary(precedence),))
                if self.accept("-")
                else self.postfix()
            )
        left = self.binary(precedence + 1)
        while symbol := self.accept(*OPERATORS[precedence]):
            left = Node(
                "apply",
                OPERATORS[precedence][symbol],
                (left, self.binary(precedence + 1)),
            )
        return left

    def postfix(self) -> Node:
        value = self.atom()
        while symbol := self.accept(".", "[", "|", "is"):
            if symbol == ".":
                value = Node("apply", _get_item, (value, Node("constant", self.name())))
            elif symbol == "[":
                value = Node("apply", _get_item, (value, self.subscript()))
                self.expect("]")
            elif symbol == "|":
                filter_fn = FILTERS[self.expect(*FILTERS)]
                value = Node(
                    "apply",
                    filter_fn,
                    (value, *(self.arguments(")") if self.accept("(") else ())),
                )
            else:
                bool_op = operator.not_ if self.accept("not") else bool
                value = Node(
                    "apply",
                    bool_op,
                    (Node("apply", TESTS[self.expect(*TESTS)], (value,)),),
                )
        return value

    def subscript(self) -> Node:
        start = Node("constant") if self.tokens[0] == ":" else self.expression()
        if not self.accept(":"):
            return start
        return Node(
            "apply",
            slice,
            (start, Node("constant") if self.tokens[0] == "]" else self.expression()),
        )

    def arguments(self, closing: str) -> tuple[Node, ...]:
        values = []
        while not self.accept(closing):
            if values:
                self.expect(",")
            values.append(self.expression())
        return tuple(values)

    def atom(self) -> Node:
        if self.accept("("):
            value = self.expression()
            self.expect(")")
            return value
        if self.accept("["):
            return Node("apply", lambda *values: list(values), self.arguments("]"))
        if self.accept("raise_exception"):
            self.expect("(")
            return Node("apply", _raise_template_error, self.arguments(")"))
        if re.fullmatch(rf"{_STRING}|0|[1-9][0-9]*", self.tokens[0], re.DOTALL):
            return Node(
                "constant", ast.literal_eval(self.tokens.popleft().replace("\n", r"\n"))
            )
        name = self.name()
        if name.lower() in _KEYWORD_VALUES:
            return Node("constant", _KEYWORD_VALUES[name.lower()])
        return Node("name", name)


def _assigned_names(node: Node) -> Iterator[str]:
    if node.kind in ("set", "for"):
        yield from (node.value, "loop")
    for child in node.children:
        yield from _assigned_names(child)


def fold_constants(node: Node, constants: Mapping[str, Any]) -> Node:
    """Return an equivalent tree with constants folded, dead branches removed and adjacent literal text merged."""
    children = tuple(fold_constants(child, constants) for child in node.children)
    match node.kind, children:
        case "name", _ if node.value in constants:
            return Node("constant", constants[node.value])
        case "apply", _ if all(child.kind == "constant" for child in children):
            try:
                return Node(
                    "constant", node.value(*(child.value for child in children))
                )
            except (TemplateError, TypeError, ArithmeticError):
                # Defer the error to render time, since the expression may be in a branch that is never taken.
                return node._replace(children=children)
        case "choice", (Node("constant", condition, _), then_branch, else_branch):
            return then_branch if condition else else_branch
        case "and" | "or", (Node("constant", condition, _) as left, right):
            return right if bool(condition) == (node.kind == "and") else left
        case "block", _:
            nested = (
                child.children if child.kind == "block" else [child]
                for child in children
            )
            children = _merge_adjacent_text(chain.from_iterable(nested))
    return node._replace(children=children)


def _merge_adjacent_text(statements: Iterator[Node]) -> tuple[Node, ...]:
    def is_literal_text(statement: Node) -> bool:
        return statement.kind == "print" and statement.children[0].kind == "constant"

    merged = []
    for is_literal, group in groupby(statements, is_literal_text):
        if not is_literal:
            merged.extend(group)
        elif text := "".join(
            _to_text(statement.children[0].value) for statement in group
        ):
            merged.append(Node("print", children=(Node("constant", text),)))
    return tuple(merged)


def _compile_node(node: Node) -> Callable[[dict, RenderOutput], Any]:
    """Compile `node` to a closure that takes the scope and the output. Expression closures return their value."""
    value = node.value
    child_fns = [_compile_node(child) for child in node.children]

    def render_block(scope: dict, out: RenderOutput) -> None:
        for child_fn in child_fns:
            child_fn(scope, out)

    def render_generation(scope: dict, out: RenderOutput) -> None:
        was_generating, out.generating = out.generating, True
        child_fns[0](scope, out)
        out.generating = was_generating

    def render_loop(scope: dict, out: RenderOutput) -> None:
        iterable = child_fns[0](scope, out) or []
        is_partial = isinstance(iterable, PartialList) and not out.excerpt_seen
        items, offset, length = (
            iterable[:3]
            if is_partial
            else (iterable, 0, len(_require_complete(iterable)))
        )
        if is_partial:
            out.muted, out.excerpt_seen = False, True
        for index, item in enumerate(items, offset):
            loop_vars = dict(
                index0=index,
                index=index + 1,
                first=not index,
                last=index == length - 1,
                length=length,
            )
            child_fns[1](scope | {value: item, "loop": loop_vars}, out)
        if is_partial:
            out.muted = offset + len(items) < length

    match node.kind:
        case "constant":
            return lambda scope, out: value
        case "name":
            return lambda scope, out: scope.get(value)
        case "apply" if value in (_get_item, _length, operator.not_):
            return lambda scope, out: value(
                *[child_fn(scope, out) for child_fn in child_fns]
            )
        case "apply":
            return lambda scope, out: value(
                *[_require_complete(child_fn(scope, out)) for child_fn in child_fns]
            )
        case "and":
            return lambda scope, out: child_fns[0](scope, out) and child_fns[1](
                scope, out
            )
        case "or":
            return lambda scope, out: child_fns[0](scope, out) or child_fns[1](
                scope, out
            )
        case "choice":
            return lambda scope, out: child_fns[1 if child_fns[0](scope, out) else 2](
                scope, out
            )
        case "print":
            return lambda scope, out: out.write(_to_text(child_fns[0](scope, out)))
        case "set":
            return lambda scope, out: scope.update({value: child_fns[0](scope, out)})
    return {"block": render_block, "generation": render_generation, "for": render_loop}[
        node.kind
    ]
