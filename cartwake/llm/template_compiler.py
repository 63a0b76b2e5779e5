"""Apply constant folding to a chat template and compile the result to Python closures.

Source text is never evaluated as Python. A template can only access strings, numbers, lists and
message fields, and can only call the built-ins listed here or functions passed to the compiler.
It must have exactly one loop, so rendering takes linear time and long conversations can be rendered
in chunks. For the same reason, only the first and last messages can be accessed by index.
"""

import json
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import quote

from cartwake.llm.template_syntax import (
    Apply,
    Assign,
    Body,
    Conditional,
    Constant,
    MessageLoop,
    Expression,
    Generation,
    If,
    Name,
    Print,
    Statement,
    TemplateError,
    parse,
)

Functions = Mapping[str, Callable]


@dataclass(frozen=True)
class _MessageSlice:
    """A view of the messages at the indices in ``places``.

    Only the conversation's first and last messages, stored in ``ends``, can be accessed.
    """

    places: range
    ends: Mapping[int, dict]

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, key: int | slice) -> "dict | _Messages":
        if isinstance(key, slice):
            return _MessageSlice(self.places[key], self.ends)
        if self.places[key] not in self.ends:
            raise TemplateError(
                "Only the first and the last message can be picked by index"
            )
        return self.ends[self.places[key]]


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    """Return a field or element, or None if it is missing. Python attributes are not accessible."""
    if isinstance(container, dict):
        return container.get(key)
    if isinstance(container, str | tuple | _MessageSlice) and isinstance(key, int):
        return container[key] if -len(container) <= key < len(container) else None
    return None


def _get_slice(container: object, start: int | None, stop: int | None) -> object:
    return (
        container[start:stop]
        if isinstance(container, str | tuple | _MessageSlice)
        else None
    )


def _raise_template_error(reason: object) -> None:
    raise TemplateError(_to_text(reason))


BUILT_INS: Functions = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, items: item in items,
    "not in": lambda item, items: item not in items,
    "not": operator.not_,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "[]": _get_item,
    "[:]": _get_slice,
    "[,]": lambda *items: items,
    "is defined": lambda value: value is not None,
    "is none": lambda value: value is None,
    "is string": lambda value: isinstance(value, str),
    "capitalize": lambda value: _to_text(value).capitalize(),
    "default": lambda value, fallback: fallback if value is None else value,
    "length": len,
    "lower": lambda value: _to_text(value).lower(),
    "raise_exception": _raise_template_error,
    "startswith": lambda value, start: _to_text(value).startswith(start),
    "strip": lambda value, characters=None: _to_text(value).strip(characters),
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "trim": lambda value: _to_text(value).strip(),
    "upper": lambda value: _to_text(value).upper(),
    "urlencode": lambda value: quote(_to_text(value)),
}


@dataclass
class RenderResult:
    """Rendered text and the (start, end) code point offsets of each ``generation`` block."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        """The full rendered text."""
        return "".join(self.pieces)

    def write(self, text: str) -> None:
        """Append text to the output."""
        self.pieces.append(text)
        self.length += len(text)


class Template:
    """A compiled template. Syntax errors and unknown names are reported at construction time.

    Inside the loop, the loop variable has ``role`` and ``content``, and ``loop`` has ``index``,
    ``index0``, ``first``, ``last`` and ``length``. Assignments in the loop are scoped to one
    iteration. ``raise_exception(reason)`` rejects a conversation with a :class:`TemplateError`.

    Args:
        source: The template source.
        constants: Named values to inline at compile time.
        filters: Additional functions that the template may call.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping[str, object] | None = None,
        filters: Functions | None = None,
    ):
        functions = {**BUILT_INS, **(filters or {})}
        bindings = {name: Constant(value) for name, value in (constants or {}).items()}
        self.tree = _Folder(functions, bindings | {"messages": Name("messages")}).body(
            parse(source)
        )
        loop_indices = [
            i for i, node in enumerate(self.tree) if isinstance(node, MessageLoop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "A template needs exactly one loop over messages, at its top level"
            )
        loop = self.tree[loop_indices[0]]
        compiler = _ClosureCompiler(functions)
        self._message_name = loop.name
        self._chosen = compiler.expression(loop.over)
        self._opening = compiler.body(self.tree[: loop_indices[0]])
        self._message = compiler.body(loop.body)
        self._closing = compiler.body(self.tree[loop_indices[0] + 1 :])
        only_iterates = (
            loop.over == Name("messages") and compiler.names_read.count("messages") == 1
        )
        self.needs_ends = not only_iterates

    def render(
        self,
        messages: Sequence[dict],
        offset: int = 0,
        total_messages: int | None = None,
        ends: Sequence[dict] | None = None,
    ) -> RenderResult:
        """Render a chunk that starts at ``offset`` in a conversation of ``total_messages``.

        Concatenating the output of consecutive chunks equals rendering the whole conversation. If
        ``needs_ends`` is true, pass the conversation's first and last messages as ``ends`` with
        each chunk.
        """
        total_messages = len(messages) if total_messages is None else total_messages
        ends_by_index = dict(
            zip(
                [0, total_messages - 1],
                ends or [*messages[:1], *messages[-1:]],
                strict=False,
            )
        )
        output = RenderResult()
        scope = {"messages": _MessageSlice(range(total_messages), ends_by_index)}
        self._opening(scope, RenderResult() if offset else output)
        if not isinstance(loop_messages := self._chosen(scope), _MessageSlice):
            raise TemplateError(
                "The loop must run over the messages or a slice of them"
            )
        for index, message in enumerate(messages, offset):
            if index in loop_messages.places:
                loop = _loop_state(
                    index - loop_messages.places.start + 1, len(loop_messages.places)
                )
                self._message(
                    scope | {self._message_name: message, "loop": loop}, output
                )
        if offset + len(messages) == total_messages:
            self._closing(scope, output)
        return output


def _loop_state(index: int, length: int) -> dict:
    counters = {"index": index, "index0": index - 1, "length": length}
    return counters | {"first": index == 1, "last": index == length}


def _call(name: str, function: Callable, args: list) -> object:
    try:
        return function(*args)
    except (ArithmeticError, TypeError) as error:
        raise TemplateError(f"Cannot apply {name!r}: {error}") from error


@dataclass
class _Folder:
    """Constant-folding pass that evaluates everything independent of the messages.

    ``known`` maps each variable to its ``Constant``, or to a ``Name`` resolved at render time.
    """

    functions: Functions
    known: dict[str, Expression]

    def body(self, body: Body) -> Body:
        folded = []
        for node in body:
            for statement in self._statement(node):
                match folded[-1:], statement:
                    case [Print(Constant(prefix))], Print(Constant(text)):
                        folded[-1] = Print(Constant(prefix + text))
                    case _:
                        folded.append(statement)
        return tuple(folded)

    def _statement(self, node: Statement) -> Body:
        match node:
            case Print(value):
                if not isinstance(value := self._expression(value), Constant):
                    return (Print(value),)
                return (
                    (Print(Constant(text)),) if (text := _to_text(value.value)) else ()
                )
            case Assign(name, value):
                value = self._expression(value)
                self.known[name] = value if isinstance(value, Constant) else Name(name)
                return (Assign(name, value),)
            case If(test, then, otherwise):
                if isinstance(test := self._expression(test), Constant):
                    return self.body(then if test.value else otherwise)
                then_scope = self._nested()
                else_scope = self._nested()
                folded = If(test, then_scope.body(then), else_scope.body(otherwise))
                for name in then_scope.known | else_scope.known:
                    if then_scope.known.get(name) is not else_scope.known.get(name):
                        self.known[name] = Name(name)
                return (folded,)
            case MessageLoop(name, body, iterable):
                folded_body = self._nested(name, "loop").body(body)
                return (MessageLoop(name, folded_body, self._expression(iterable)),)
            case Generation(body):
                return (Generation(self.body(body)),)

    def _expression(self, node: Expression) -> Expression:
        match node:
            case Name(name):
                if name not in self.known:
                    raise TemplateError(f"Unknown name {name!r}")
                return self.known[name]
            case Apply("is defined", (Name(name),)) if name not in self.known:
                return Constant(False)
            case Apply(name, operands):
                if name not in self.functions:
                    raise TemplateError(f"Unknown filter {name!r}")
                operands = tuple(map(self._expression, operands))
                is_constant = all(isinstance(operand, Constant) for operand in operands)
                if not is_constant or self.functions[name] is _raise_template_error:
                    return Apply(name, operands)
                return Constant(
                    _call(name, self.functions[name], [arg.value for arg in operands])
                )
            case Conditional(test, then, otherwise):
                if isinstance(test := self._expression(test), Constant):
                    return self._expression(then if test.value else otherwise)
                return Conditional(
                    test, self._expression(then), self._expression(otherwise)
                )
        return node

    def _nested(self, *variables: str) -> "_Folder":
        return _Folder(
            self.functions, self.known | {name: Name(name) for name in variables}
        )


@dataclass(frozen=True)
class _ClosureCompiler:
    """Compiles each AST node to a closure, so rendering never has to traverse the tree."""

    functions: Functions
    in_generation: bool = False
    names_read: list[str] = field(default_factory=list)

    def body(self, body: Body) -> Callable[[dict, RenderResult], None]:
        steps = [self._statement(node) for node in body]

        def run(scope: dict, output: RenderResult) -> None:
            for step in steps:
                step(scope, output)

        return run

    def _statement(self, node: Statement) -> Callable[[dict, RenderResult], None]:
        match node:
            case Print(Constant(text)):
                return lambda scope, output: output.write(text)
            case Print(value):
                evaluate = self.expression(value)
                return lambda scope, output: output.write(_to_text(evaluate(scope)))
            case Assign(name, value):
                evaluate = self.expression(value)
                return lambda scope, output: scope.update({name: evaluate(scope)})
            case If(test, then, otherwise):
                test_fn = self.expression(test)
                then_fn = self.body(then)
                else_fn = self.body(otherwise)
                return lambda scope, output: (then_fn if test_fn(scope) else else_fn)(
                    scope, output
                )
            case Generation(body) if not self.in_generation:
                body_fn = replace(self, in_generation=True).body(body)

                def render_with_span(scope: dict, output: RenderResult) -> None:
                    start = output.length
                    body_fn(scope, output)
                    output.spans.append((start, output.length))

                return render_with_span
        raise TemplateError("Neither the loop nor a generation block may be nested")

    def expression(self, node: Expression) -> Callable[[dict], object]:
        match node:
            case Constant(value):
                return lambda scope: value
            case Name(name):
                self.names_read.append(name)
                return lambda scope: scope.get(name)
            case Apply(name, operands):
                function = self.functions[name]
                operand_fns = list(map(self.expression, operands))
                return lambda scope: _call(
                    name, function, [fn(scope) for fn in operand_fns]
                )
            case Conditional(test, then, otherwise):
                test_fn, then_fn, else_fn = map(
                    self.expression, (test, then, otherwise)
                )
                return lambda scope: (
                    then_fn(scope) if test_fn(scope) else else_fn(scope)
                )
