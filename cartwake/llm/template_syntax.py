"""Parse chat templates, which are written in a small subset of Jinja.

``{{ value }}`` outputs a value, ``{# ... #}`` is a comment, and a ``-`` just inside a tag strips
whitespace on that side. Supported statements are ``if`` with ``elif`` and ``else``, ``set``,
``for ... in messages``, and ``generation``, which marks the text a model is trained to produce.

Expressions support strings, integers, ``true``, ``false``, ``none``, lists, names, ``a.b``, ``a[b]``,
``a[b:c]``, ``a | f(b)``, ``a is [not] test``, ``%``, ``+ -``, ``~``, comparisons, ``in``, ``not``,
``and``, ``or`` and ``a if test else b``, from highest to lowest precedence. ``f(a, b)`` and
``a.f(b)`` are alternative syntax for the filter ``f`` and never call a Python method.
"""

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter applied to its operands."""

    function: str
    operands: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional expression that evaluates only one branch. Also represents ``and`` and ``or``."""

    test: "Expression"
    then: "Expression"
    otherwise: "Expression"


Expression = Constant | Name | Apply | Conditional


@dataclass(frozen=True)
class Print:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    then: "Body"
    otherwise: "Body"


@dataclass(frozen=True)
class MessageLoop:
    """A ``for`` loop over all messages or a slice of them, as given by ``over``."""

    name: str
    body: "Body"
    over: Expression = Name("messages")


@dataclass(frozen=True)
class Generation:
    body: "Body"


Statement = Print | Assign | If | MessageLoop | Generation
Body = tuple[Statement, ...]

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_CODE_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_PATTERN = re.compile(
    rf"(\{{\{{{_CODE_PATTERN}\}}\}}|\{{%{_CODE_PATTERN}%\}}|\{{#.*?#\}})", re.DOTALL
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|not in\b|\w+|[=!<>]=|\S", re.DOTALL)
_KEYWORDS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_BINARY_PRECEDENCE = (
    ("==", "!=", "<", "<=", ">", ">=", "in", "not in"),
    ("~",),
    ("+", "-"),
    ("%",),
)


def parse(source: str) -> Body:
    """Parse a template into a syntax tree."""
    return _parse_body(_tokenize_template(source))[0]


def _tokenize_template(source: str) -> Iterator["Print | _Tag"]:
    """Yield the template's output nodes and statement tags in source order."""
    parts = ["", *_TAG_PATTERN.split(source), ""]
    for prev_tag, text, tag in zip(parts[:-1:2], parts[1::2], parts[2::2], strict=True):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield Print(Constant(text.rstrip() if tag[2:3] == "-" else text))
        tag_parser = _Tag(tag[2:-2].removeprefix("-").removesuffix("-"))
        if tag.startswith("{{"):
            yield Print(tag_parser.last_expression())
        elif tag.startswith("{%"):
            yield tag_parser


def _parse_body(
    segments: Iterator["Print | _Tag"], *end_keywords: str
) -> tuple[Body, "_Tag | None"]:
    """Parse up to a tag starting with one of ``end_keywords`` and return the body and that tag."""
    body = []
    for segment in segments:
        if isinstance(segment, Print):
            body.append(segment)
        elif segment.peek() in end_keywords:
            return tuple(body), segment
        else:
            body.append(_statement(segment, segments))
    if end_keywords:
        raise TemplateError(f"Missing {end_keywords[-1]}")
    return tuple(body), None


def _parse_closed_body(segments: Iterator["Print | _Tag"], end_keyword: str) -> Body:
    body, end_tag = _parse_body(segments, end_keyword)
    end_tag.expect(end_keyword, "")
    return body


def _statement(tag: "_Tag", segments: Iterator["Print | _Tag"]) -> Statement:
    match tag.take():
        case "if":
            return _parse_if(tag, segments)
        case "set":
            name = tag.name()
            tag.expect("=")
            return Assign(name, tag.last_expression())
        case "for":
            name = tag.name()
            tag.expect("in")
            iterable = tag.last_expression()
            return MessageLoop(name, _parse_closed_body(segments, "endfor"), iterable)
        case "generation":
            tag.expect("")
            return Generation(_parse_closed_body(segments, "endgeneration"))
        case other:
            raise TemplateError(f"Unexpected statement {other!r}")


def _parse_if(tag: "_Tag", segments: Iterator["Print | _Tag"]) -> If:
    test = tag.last_expression()
    then_body, end_tag = _parse_body(segments, "elif", "else", "endif")
    keyword = end_tag.take()
    if keyword == "elif":
        return If(test, then_body, (_parse_if(end_tag, segments),))
    end_tag.expect("")
    return If(
        test,
        then_body,
        _parse_closed_body(segments, "endif") if keyword == "else" else (),
    )


class _Tag:
    """Recursive descent parser for the tokens in one tag. An empty token marks the end of input."""

    def __init__(self, code: str):
        self._code = code.strip()
        self._tokens = deque(_TOKEN_PATTERN.findall(code))

    def peek(self) -> str:
        return self._tokens[0] if self._tokens else ""

    def take(self) -> str:
        return self._tokens.popleft() if self._tokens else ""

    def accept(self, *choices: str) -> str:
        return self.take() if self.peek() in choices else ""

    def expect(self, *tokens: str) -> None:
        for token in tokens:
            if self.take() != token:
                raise TemplateError(
                    f"Expected {token or 'nothing more'} in {self._code!r}"
                )

    def name(self) -> str:
        if not self.peek().isidentifier():
            raise TemplateError(f"Expected a name in {self._code!r}")
        return self.take()

    def last_expression(self) -> Expression:
        value = self._expression()
        self.expect("")
        return value

    def _expression(self) -> Expression:
        value = self._disjunction()
        if not self.accept("if"):
            return value
        test = self._disjunction()
        return Conditional(
            test, value, self._expression() if self.accept("else") else Constant(None)
        )

    def _disjunction(self) -> Expression:
        value = self._conjunction()
        return (
            Conditional(value, value, self._disjunction())
            if self.accept("or")
            else value
        )

    def _conjunction(self) -> Expression:
        value = self._negation()
        return (
            Conditional(value, self._conjunction(), value)
            if self.accept("and")
            else value
        )

    def _negation(self) -> Expression:
        return (
            Apply("not", (self._negation(),)) if self.accept("not") else self._binary(0)
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_BINARY_PRECEDENCE):
            return self._suffixed()
        value = self._binary(level + 1)
        while operator := self.accept(*_BINARY_PRECEDENCE[level]):
            value = Apply(operator, (value, self._binary(level + 1)))
        return value

    def _suffixed(self) -> Expression:
        value = self._atom()
        while operator := self.accept(".", "[", "|", "is"):
            value = (
                self._subscript(value)
                if operator == "["
                else self._named_suffix(operator, value)
            )
        return value

    def _subscript(self, value: Expression) -> Expression:
        start = Constant(None) if self.peek() == ":" else self._expression()
        if self.accept(":"):
            stop = Constant(None) if self.accept("]") else self._enclosed("]")
            return Apply("[:]", (value, start, stop))
        self.expect("]")
        return Apply("[]", (value, start))

    def _named_suffix(self, operator: str, value: Expression) -> Expression:
        if operator == "is":
            is_negated = self.accept("not")
            test = Apply(f"is {self.name()}", (value,))
            return Apply("not", (test,)) if is_negated else test
        name = self.name()
        if self.accept("("):
            return Apply(name, (value, *self._items(")")))
        return (
            Apply(name, (value,))
            if operator == "|"
            else Apply("[]", (value, Constant(name)))
        )

    def _atom(self) -> Expression:
        if self.accept("("):
            return self._enclosed(")")
        if self.accept("["):
            return Apply("[,]", self._items("]"))
        if self.accept("-"):
            return Apply("-", (Constant(0), self._suffixed()))
        if re.fullmatch(_STRING_PATTERN, self.peek(), re.DOTALL):
            text = self.take()[1:-1]
            return Constant(
                re.sub(r"(?s)\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text)
            )
        if self.peek().isdecimal():
            return Constant(int(self.take()))
        name = self.name()
        if self.accept("("):
            return Apply(name, self._items(")"))
        return (
            Constant(_KEYWORDS[name.lower()])
            if name.lower() in _KEYWORDS
            else Name(name)
        )

    def _enclosed(self, end_token: str) -> Expression:
        value = self._expression()
        self.expect(end_token)
        return value

    def _items(self, end_token: str) -> tuple[Expression, ...]:
        items = []
        while not self.accept(end_token):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)
