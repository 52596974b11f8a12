"""Extract assignments of literals to names from source code and configuration files.

A single error-tolerant lexer handles all syntaxes, because documents carry no language label and often embed
code in prose. Comments are tokenized too, since a commented-out credential is still a leak.
"""

import re
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

_TOKEN_PATTERN = re.compile(
    r"""(?P<string>(?<!\w)[bfruBFRU@]{0,2}(?:
            (?P<fence>\"{3}|'{3})(?P<long>(?s:.*?))(?P=fence)
            |(?<!\\)(?P<quote>["'`])(?P<short>(?:(?!(?P=quote))[^\\\n]|\\.)*+)(?P=quote)))
        |(?P<element><(?P<tag>[A-Za-z_][\w.:-]*+)>\s*+(?P<content>[^<>]++)(?=</))
        |(?P<name>(?:--?|[$@])?[^\W\d]\w*+(?:[.-]\w++)*+)
        |(?P<compare>[=!<>]==?|::)
        |(?P<bind>:=|=>|[+?]?=|:(?!//))
        |(?P<join>\+|\|\||\?\?)
        |(?P<open>[(\[])|(?P<close>[)\]])|(?P<comma>,)|(?P<line>\n)|(?P<other>\w++|\S)""",
    re.VERBOSE,
)
_BARE_VALUE_PATTERN = re.compile(
    r"[ \t]*+(?:&(?P<anchor>[\w-]++)[ \t]++)?(?P<value>[^\s;,&\"'`]*+)"
)
_BLOCK_VALUE_PATTERN = re.compile(
    r"[ \t]*+[|>][+-]?\r?\n(?P<pad>[ \t]++)(?P<value>[^\r\n]*+(?:\r?\n(?P=pad)[^\r\n]*+)*+)"
)
_LINE_END_PATTERN = re.compile(r"[ \t]*+(?:[#;\r\n]|\Z)")
_CODE_PATTERN = re.compile(r"[$@]?[\w.]*+[(\[{]")
_INTERPOLATION_PATTERN = re.compile(
    r"(?:\$?\{+ *|[$%]\(|^[$*])([A-Za-z_][\w.-]*+)(?: *\}+|\)s?|$)"
)

# Keywords followed by a name and its value, with no assignment operator between them.
_DECLARATION_KEYWORDS = frozenset({"define", "ENV", "ARG", "setenv"})
# SQL and Terraform keywords that directly precede a string, mapped to the name that string is bound to.
_KEYWORDS = {"IDENTIFIED BY": "password", "PASSWORD": "password", "variable": "name"}
# Fields of a name/value config record. Metadata fields may appear between the name and the value.
_NAME_FIELDS = frozenset({"name", "key", "parameterkey", "param-name"})
_METADATA_FIELDS = frozenset({"type", "description", "sensitive"})
_VALUE_FIELDS = frozenset({"value", "default", "parametervalue", "param-value"})
_SETTING_NAME_PATTERN = re.compile(r"[^\W\d][\w.:/-]*+")
# Calls whose first argument is a config key or a prompt rather than the value itself.
_LOOKUP_PATTERN = re.compile(
    r"(?i)env|get|fetch|lookup|read|load|open|input|prompt|config"
)

# Calls nested deeper than this are parsed as separate statements.
_MAX_NESTING = 32


class Token(NamedTuple):
    """A lexer token. For strings and XML elements the span covers only the content; an element's ``text`` is its tag."""

    kind: str
    text: str
    start: int
    end: int


class Binding(NamedTuple):
    """An assigned name, with the literals and references that make up its value."""

    name: str
    literals: list[Token]
    references: list[str]


_END_TOKEN = Token("line", "", -1, -1)


def tokenize(text: str) -> Iterator[Token]:
    for match in _TOKEN_PATTERN.finditer(text):
        kind = match.lastgroup
        if kind == "element":
            start = match.start("content")
            yield Token(
                kind, match["tag"], start, start + len(match["content"].rstrip())
            )
        else:
            group = kind if kind != "string" else "long" if match["fence"] else "short"
            yield Token(kind, match[group], *match.span(group))


class _BindingParser:
    """Parse the bindings in one document. Each token is part of the value of at most one binding per syntactic form."""

    def __init__(self, text: str):
        self._text = text
        self._tokens = [*tokenize(text), *[_END_TOKEN] * 4]
        self._block_until = self._bare_until = self._code_until = 0

    def __iter__(self) -> Iterator[Binding]:
        tokens = self._tokens
        for idx, token in enumerate(tokens):
            if token.kind == "element":
                yield self._bound(
                    token.text, token._replace(text=self._text[token.start : token.end])
                )
            elif (
                token.text in ("=", ":=")
                and token.kind == "bind"
                and len(names := self._listed_names(idx)) > 1
            ):
                yield from self._in_parallel(names, idx)
            elif token.kind == "bind" and (target_idx := self._target(idx)) is not None:
                yield from self._assigned(target_idx, idx)
            elif (
                token.kind == "string"
                and tokens[idx - 1].kind == "open"
                and tokens[idx + 1].kind == "comma"
            ):
                if tokens[idx - 1].text == "(" and tokens[idx - 2].kind == "name":
                    yield self._coded(token.text, idx + 2)
            elif token.kind == "string" and tokens[idx - 1].kind == "name":
                prev_word = tokens[idx - 1].text
                if name := _KEYWORDS.get(prev_word) or _KEYWORDS.get(
                    f"{tokens[idx - 2].text} {prev_word}"
                ):
                    yield self._bound(name, token)
            elif token.kind == "name":
                if (
                    token.text.startswith("--")
                    or tokens[idx - 1].text in _DECLARATION_KEYWORDS
                ):
                    if tokens[idx + 1].kind != "bind" and not tokens[
                        idx + 1
                    ].text.startswith("-"):
                        yield from self._assigned(idx, idx)
                elif tokens[idx + 1].text == "(" and re.search(
                    r"\b(?:set|with)[A-Z_]\w*$", token.text
                ):
                    yield self._coded(token.text, idx + 2)

    def _listed_names(self, idx: int) -> list[str]:
        """Return the comma-separated target names from the start of the line to the operator at ``idx``."""
        tokens, first_idx = self._tokens, idx - 1
        while (
            tokens[first_idx].kind == "name" and tokens[first_idx - 1].kind == "comma"
        ):
            first_idx -= 2
        is_statement = tokens[first_idx].kind == "name" and (
            self._opens_line(first_idx) or tokens[first_idx - 1].text == "var"
        )
        # Without a space before the operator, it is a keyword argument on a continuation line.
        has_space = tokens[idx].start > tokens[idx - 1].end
        return (
            [token.text for token in tokens[first_idx:idx:2]]
            if is_statement and has_space
            else []
        )

    def _in_parallel(self, names: list[str], idx: int) -> Iterator[Binding]:
        """Yield the bindings of a multiple assignment (``a, b = x, y``), stopping when the values run out."""
        for name in names:
            yield self._coded(name, idx + 1)
            if self._tokens[self._code_until].kind != "comma":
                return
            idx = self._code_until

    def _target(self, idx: int) -> int | None:
        """Return the token index of the assignment target for the operator at ``idx``, or None.

        Supports ``x =``, ``"x":``, ``a["x"] =`` and the typed forms ``x: str =``, ``x[8] =`` and ``var x string =``.
        """
        tokens, target_idx = self._tokens, idx - 1
        if (
            tokens[idx].text == ":"
            and tokens[idx + 1].kind == "name"
            and tokens[idx + 2].text == "="
        ):
            return None if tokens[idx + 2].start > tokens[idx + 1].end else target_idx
        if tokens[target_idx].text == "]":
            target_idx -= (
                2
                if tokens[idx - 2].kind == "open"
                else 3 if tokens[idx - 2].text.isdecimal() else 1
            )
        elif tokens[target_idx].text == "string" and tokens[idx - 3].text in (
            "var",
            "const",
        ):
            target_idx -= 1
        elif (
            tokens[idx].text == "="
            and tokens[idx].start > tokens[target_idx].end
            and tokens[idx - 2].text == ":"
        ):
            target_idx -= 2
        return target_idx if tokens[target_idx].kind in ("name", "string") else None

    def _assigned(self, target_idx: int, idx: int) -> Iterator[Binding]:
        """Yield bindings for the value after token ``idx``. Unquoted values are literals only in config-style syntax."""
        text = self._text
        name = self._tokens[target_idx]
        operator = self._tokens[idx]
        if operator.start < self._bare_until:
            return
        if operator.start >= self._block_until and (
            block_match := _BLOCK_VALUE_PATTERN.match(text, operator.end)
        ):
            self._block_until = block_match.end()
            yield self._bound(
                name.text,
                Token("string", block_match["value"], *block_match.span("value")),
            )
            return
        next_token = self._tokens[idx + 1]
        at_line_start = self._opens_line(target_idx)
        is_option = target_idx == idx or (
            operator.text == "=" and name.end + 1 == next_token.start
        )
        is_code = next_token.text != "$" and _CODE_PATTERN.match(text, next_token.start)
        bare_match = (
            _BARE_VALUE_PATTERN.match(text, operator.end)
            if (is_option or at_line_start) and not is_code
            else None
        )
        if (
            bare_match
            and bare_match["value"]
            and (is_option or _LINE_END_PATTERN.match(text, bare_match.end()))
        ):
            self._bare_until = bare_match.end()
            binding = self._bound(
                name.text, Token("bare", bare_match["value"], *bare_match.span("value"))
            )
        else:
            binding = self._coded(
                name.text, idx + (3 if bare_match and bare_match["anchor"] else 1)
            )
        yield binding
        if bare_match and bare_match["anchor"]:
            yield Binding(bare_match["anchor"], [], [name.text])

    def _opens_line(self, idx: int) -> bool:
        return (
            self._tokens[idx - 1 - (self._tokens[idx - 1].text in ("-", "#"))].kind
            == "line"
        )

    @staticmethod
    def _bound(name: str, literal: Token) -> Binding:
        return Binding(name, [literal], _INTERPOLATION_PATTERN.findall(literal.text))

    def _coded(self, name: str, idx: int) -> Binding:
        """Bind ``name`` to the expression at ``idx``, or only to its first operand if nested in another expression."""
        binding = Binding(name, [], [])
        if idx < self._code_until:
            self._operand(binding, idx, _MAX_NESTING)
        else:
            self._code_until = self._expression(binding, idx, 0)
        return binding

    def _expression(self, binding: Binding, idx: int, depth: int) -> int:
        """Add operands joined by ``+``, fallback operators or adjacency to ``binding``. Return the next token index."""
        tokens = self._tokens
        while (next_idx := self._operand(binding, idx, depth)) > idx:
            idx = self._past_lines(next_idx) if depth else next_idx
            if tokens[idx].kind == "join" or tokens[idx][:2] == ("name", "or"):
                idx = self._past_lines(idx + 1)
            elif not tokens[idx].kind == tokens[next_idx - 1].kind == "string":
                break
        return idx

    def _operand(self, binding: Binding, idx: int, depth: int) -> int:
        token, callee = self._tokens[idx], ""
        if token.kind == "string":
            binding.literals.append(token)
            binding.references.extend(_INTERPOLATION_PATTERN.findall(token.text))
            return idx + 1
        if token.kind == "name":
            callee, idx = token.text, idx + 1
            if self._tokens[idx].kind != "open":
                binding.references.append(callee)
        if self._tokens[idx].kind != "open" or depth >= _MAX_NESTING:
            return idx
        is_lookup = bool(callee) and (
            self._tokens[idx].text == "[" or bool(_LOOKUP_PATTERN.search(callee))
        )
        arg_idx = 0
        while arg_idx == 0 or self._tokens[idx].kind == "comma":
            # Take the default value of a lookup, the first argument of any other call, and all items of a list.
            is_value = not callee or arg_idx == is_lookup
            idx = self._expression(
                binding if is_value else Binding("", [], []),
                self._past_lines(idx + 1),
                depth + 1,
            )
            arg_idx += 1
        return idx + (self._tokens[idx].kind == "close")

    def _past_lines(self, idx: int) -> int:
        while self._tokens[idx][:2] == ("line", "\n"):
            idx += 1
        return idx


def _merge_name_value_bindings(bindings: Iterable[Binding]) -> list[Binding]:
    """Merge pairs such as ``name: X`` and ``value: Y`` into a single binding of X to Y."""
    merged, name_idx = [], None
    for binding in bindings:
        field = binding.name.lower()
        if name_idx is not None and field in _VALUE_FIELDS:
            binding = binding._replace(name=merged.pop(name_idx).literals[0].text)
        if (
            field in _NAME_FIELDS
            and len(binding.literals) == 1
            and _SETTING_NAME_PATTERN.fullmatch(binding.literals[0].text)
        ):
            name_idx = len(merged)
        elif field not in _METADATA_FIELDS:
            name_idx = None
        merged.append(binding)
    return merged


def parse_bindings(text: str) -> list[Binding]:
    return _merge_name_value_bindings(_BindingParser(text))


def propagate_literals(
    bindings: list[Binding], target_indices: list[int]
) -> Iterator[tuple[int, Token, int]]:
    """Yield ``(target index, literal, hops)`` for each literal that flows into a target, using the first such target.

    A reference resolves to the closest preceding binding of that name, or else the first later one. An unquoted value
    that names another binding is also a reference. Each binding is visited once, so the search terminates on cycles.
    """
    indices_by_name = defaultdict(list)
    for idx, binding in enumerate(bindings):
        indices_by_name[binding.name.lstrip("$@")].append(idx)

    def resolve(name: str, referrer_idx: int) -> int | None:
        candidates = indices_by_name.get(name.lstrip("$@")) or indices_by_name.get(
            name.rpartition(".")[2]
        )
        return (
            candidates and candidates[max(bisect_left(candidates, referrer_idx) - 1, 0)]
        )

    visited = {None}
    for target_idx in target_indices:
        queue = deque([(target_idx, 0)])
        while queue:
            idx, hops = queue.popleft()
            if idx in visited:
                continue
            visited.add(idx)
            queue.extend(
                (resolve(name, idx), hops + 1) for name in bindings[idx].references
            )
            for literal in bindings[idx].literals:
                if (
                    literal.kind == "bare"
                    and (source_idx := resolve(literal.text, idx)) is not None
                ):
                    queue.append((source_idx, hops + 1))
                else:
                    yield target_idx, literal, hops
