"""Chat templates, compiled to Python closures.

The template language has text, ``{{ value | filter }}``, ``{% for x in list
%}``, ``{% if a == b %} ... {% else %}`` and ``{% generation %}``, which marks
what a model should learn to write.  Values are names, fields (``m.role``)
and quoted strings.  A template reaches nothing but the variables it is given
and the listed filters.  It is parsed once to a syntax tree; constant parts
are folded; every remaining node becomes a closure that appends to the output.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

_TAGS = re.compile(r"({{.*?}}|{%.*?%})", re.S)
_VALUE = re.compile(r"""\s*(?:'([^']*)'|"([^"]*)"|([A-Za-z]\w*)(?:\.([A-Za-z]\w*))?)((?:\s*\|\s*\w+)*)\s*""")
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Break control strings (``<|...|>``) in a text; ``unescape`` restores them.

    >>> escape("<|im_end|>")
    '<\\\\|im_end|>'
    """
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def escape_line(text: str) -> str:
    """Like ``escape``, for text that must stay on one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape, "escape_line": escape_line, "trim": str.strip, "upper": str.upper,
    "lower": str.lower}


class TemplateError(ValueError):
    """The template is not well formed."""


# --- Syntax tree: tuples of a kind and its parts ---------------------------------

def _value(source: str) -> tuple:
    """``("const", text)`` or ``("get", name, field, filters)``; constants are folded."""
    m = _VALUE.fullmatch(source)
    if not m:
        raise TemplateError(f"not a value: {source!r}")
    names = [f.strip() for f in m[5].split("|") if f.strip()]
    if unknown := [n for n in names if n not in FILTERS]:
        raise TemplateError(f"unknown filter: {unknown[0]}")
    if m[3] is None:
        text = m[1] if m[1] is not None else m[2]
        for name in names:
            text = FILTERS[name](text)
        return ("const", text)
    return ("get", m[3], m[4], tuple(names))


def _joined(nodes: list[tuple]) -> list[tuple]:
    """Neighbouring constants as one."""
    out: list[tuple] = []
    for node in nodes:
        if node[0] == "const" and out and out[-1][0] == "const":
            out[-1] = ("const", out[-1][1] + node[1])
        elif node != ("const", ""):
            out.append(node)
    return out


def parse(template: str) -> list[tuple]:
    """The syntax tree: a list of nodes, constant tests already decided."""
    parts = iter(_TAGS.split(template))

    def block(until: tuple[str, ...]) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        for part in parts:
            if part.startswith("{{"):
                nodes.append(_value(part[2:-2]))
                continue
            if not part.startswith("{%"):
                nodes.append(("const", part))
                continue
            word, _, rest = part[2:-2].strip().partition(" ")
            if word in until:
                return _joined(nodes), word
            if word == "for":
                name, _, source = rest.partition(" in ")
                nodes.append(("for", name.strip(), _value(source), block(("endfor",))[0]))
            elif word == "generation":
                nodes.append(("generation", block(("endgeneration",))[0]))
            elif word == "if":
                left, equal, right = rest.partition("==")
                test = (_value(left), _value(right) if equal else None)
                yes, end = block(("else", "endif"))
                no = block(("endif",))[0] if end == "else" else []
                if all(t is not None and t[0] == "const" for t in test):
                    nodes += yes if test[0] == test[1] else no
                else:
                    nodes.append(("if", *test, yes, no))
            else:
                raise TemplateError(f"unexpected tag: {part}")
        if until:
            raise TemplateError(f"missing {until[-1]}")
        return _joined(nodes), ""

    return block(())[0]


# --- Closures -------------------------------------------------------------------

class Output:
    """Rendered text with the spans, in code points, that were marked for learning."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _getter(node: tuple) -> Callable[[dict], object]:
    if node[0] == "const":
        return lambda scope, text=node[1]: text
    _, name, field, names = node
    filters = [FILTERS[n] for n in names]

    def get(scope: dict):
        value = scope[name] if field is None else scope[name][field]
        for apply in filters:
            value = apply(value)
        return value
    return get


def _compile(nodes: list[tuple]) -> Callable[[dict, Output], None]:
    steps = [_step(n) for n in nodes]

    def run(scope: dict, out: Output) -> None:
        for step in steps:
            step(scope, out)
    return run


def _step(node: tuple) -> Callable[[dict, Output], None]:
    kind = node[0]
    if kind == "const":
        return lambda scope, out, text=node[1]: out.write(text)
    if kind == "get":
        return lambda scope, out, get=_getter(node): out.write(get(scope))
    if kind == "generation":
        inner = _compile(node[1])

        def mark(scope: dict, out: Output) -> None:
            start = out.length
            inner(scope, out)
            out.spans.append((start, out.length))
        return mark
    if kind == "for":
        source, body = _getter(node[2]), _compile(node[3])

        def loop(scope: dict, out: Output) -> None:
            for item in source(scope):
                body({**scope, node[1]: item}, out)
        return loop
    left, right = _getter(node[1]), _getter(node[2]) if node[2] else None
    yes, no = _compile(node[3]), _compile(node[4])

    def choose(scope: dict, out: Output) -> None:
        holds = left(scope) == right(scope) if right else bool(left(scope))
        (yes if holds else no)(scope, out)
    return choose


def compile_template(template: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's variables that returns the text and its marked spans."""
    def render(run: Callable, **scope) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(scope, out)
        return "".join(out.parts), out.spans
    return partial(render, _compile(parse(template)))
