"""Rewrite pattern matching in user-supplied SQL to support strings with an RTRIM collation.

Spark does not support pattern matching under RTRIM collations. Inputs are therefore switched to a
plain case-insensitive collation, and string results are cast back to the RTRIM collation.
"""

import re
from collections.abc import Callable

COLLATION = "UTF8_LCASE_RTRIM"
_CASE_INSENSITIVE_COLLATE = "COLLATE UTF8_LCASE"
_COLLATED_STRING_TYPE = f"string COLLATE {COLLATION}"

# Spark's pattern operators (also callable as functions), its pattern functions with non-string
# results, and the remaining pattern functions mapped to their return types.
_OPERATORS = ("like", "ilike", "rlike", "regexp")
_MATCH_FUNCTIONS = ("regexp_like", "regexp_count", "regexp_instr")
_FUNCTION_RETURN_TYPES = {
    "regexp_extract": _COLLATED_STRING_TYPE,
    "regexp_replace": _COLLATED_STRING_TYPE,
    "regexp_substr": _COLLATED_STRING_TYPE,
    "regexp_extract_all": f"array<{_COLLATED_STRING_TYPE}>",
    "split": f"array<{_COLLATED_STRING_TYPE}>",
    "str_to_map": f"map<{_COLLATED_STRING_TYPE}, {_COLLATED_STRING_TYPE}>",
}

_FLAGS = re.IGNORECASE | re.DOTALL
_LITERAL = r"""(?:\br'[^']*'|\br"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")"""
_QUOTED_OR_COMMENT = rf"{_LITERAL}|`[^`]*`|--[^\n]*|/\*.*?\*/"
_FIXED_PATTERN = re.compile(rf"\s*(?:(?:ANY|SOME|ALL)\b|{_LITERAL}(?!\s*\|\|))", _FLAGS)
_OPERATOR = rf"(?<![\w.])(?:NOT\s+)?(?:{'|'.join(_OPERATORS)})\b"
_EXPLICIT_COLLATION = r"\bCOLLATE(?:\s+\w+\b(?<!_RTRIM)|\s*\([^()]*\))[\s)]*"


def rewrite_sql_for_collation(sql: str) -> str:
    """Make pattern matching case-insensitive, except on inputs with an explicit collation."""

    def add_collation(match: re.Match) -> str:
        if match["own"]:
            return match[0]
        # Prepend a collated empty string so that a computed pattern inherits its collation.
        is_fixed = _FIXED_PATTERN.match(match.string, match.end())
        return f"{_CASE_INSENSITIVE_COLLATE} {match[0]}" + (
            "" if is_fixed else f" '' {_CASE_INSENSITIVE_COLLATE} ||"
        )

    return replace_in_sql(
        _rewrite_pattern_calls(sql),
        f"(?P<own>{_EXPLICIT_COLLATION})?{_OPERATOR}",
        add_collation,
    )


def replace_in_sql(
    sql: str, pattern: str, replacement: Callable[[re.Match], str]
) -> str:
    """Apply a case-insensitive ``re.sub`` outside string literals, quoted names and comments."""
    combined = f"{pattern}|(?P<kept>{_QUOTED_OR_COMMENT})"
    return re.sub(
        combined, lambda match: match["kept"] or replacement(match), sql, flags=_FLAGS
    )


def _rewrite_pattern_calls(sql: str) -> str:
    """Rewrite pattern function calls, leaving unbalanced parentheses for Spark to report."""
    args_stack = [[""]]
    for token in re.split(f"({_QUOTED_OR_COMMENT}|[(),])", sql, flags=_FLAGS):
        if token == "(":
            args_stack.append([""])
        elif token == ",":
            args_stack[-1].append("")
        elif token == ")" and len(args_stack) > 1:
            arguments = args_stack.pop()
            args_stack[-1][-1] = _rewrite_call_arguments(args_stack[-1][-1], *arguments)
        else:
            args_stack[-1][-1] += token
    return "(".join(map(",".join, args_stack))


def _rewrite_call_arguments(prefix: str, text: str, *args: str) -> str:
    """Collate a pattern function's input and pattern, which are always its first two arguments."""
    name_match = re.search(r"(?<![\w.])(\w+)\s*$", prefix)
    name = name_match[1].lower() if name_match else None
    if not (
        name in _FUNCTION_RETURN_TYPES
        or name in _MATCH_FUNCTIONS
        or (name in _OPERATORS and args)
    ):
        return f"{prefix}({','.join([text, *args])})"
    if not re.search(f"{_EXPLICIT_COLLATION}$", text, _FLAGS):
        text, *pattern = (
            f"({arg}) {_CASE_INSENSITIVE_COLLATE}" for arg in (text, *args[:1])
        )
        args = (*pattern, *args[1:])
    # Quote the function name so that it is not mistaken for an operator.
    call = f"`{name}`({','.join([text, *args])})"
    call = (
        f"CAST({call} AS {_FUNCTION_RETURN_TYPES[name]})"
        if name in _FUNCTION_RETURN_TYPES
        else call
    )
    return prefix[: name_match.start()] + call
