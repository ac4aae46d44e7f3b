"""License restriction scores and evaluation of SPDX expressions such as ``MIT OR (GPL-2.0+ WITH x-exception)``."""

import re
from typing import NamedTuple

from examlake.shipping import register_module_by_value

register_module_by_value(__name__)

PUBLIC_DOMAIN = 0.1
PERMISSIVE = 0.25
WEAK_COPYLEFT = 0.5
COPYLEFT = 0.7
UNKNOWN_LICENSE = 0.8
LIMITED_USE = 0.9
ALL_RIGHTS_RESERVED = 1.0

# Restriction score of each license family, keyed by label prefix.
RESTRICTION_BY_FAMILY = {
    "0bsd": PUBLIC_DOMAIN,
    "agpl": COPYLEFT,
    "all-rights-reserved": ALL_RIGHTS_RESERVED,
    "apache": PERMISSIVE,
    "bsd": PERMISSIVE,
    "bsl": PERMISSIVE,
    "cc-by": PERMISSIVE,
    "cc-by-nc": LIMITED_USE,
    "cc-by-nd": LIMITED_USE,
    "cc-by-sa": COPYLEFT,
    "cc0": PUBLIC_DOMAIN,
    "epl": WEAK_COPYLEFT,
    "gfdl": COPYLEFT,
    "gpl": COPYLEFT,
    "isc": PERMISSIVE,
    "lgpl": WEAK_COPYLEFT,
    "mit": PERMISSIVE,
    "mpl": WEAK_COPYLEFT,
    "public-domain": PUBLIC_DOMAIN,
    "unlicense": PUBLIC_DOMAIN,
    "zlib": PERMISSIVE,
}
_FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted(RESTRICTION_BY_FAMILY, key=len, reverse=True))})(?:-|$)"
)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)", re.IGNORECASE | re.ASCII
)


class LicenseTerms(NamedTuple):
    """An expression's license labels, restriction score and end offset in the text."""

    labels: frozenset[str]
    restriction: float
    end: int = 0


def get_restriction_score(label: str) -> float:
    family_match = _FAMILY_PATTERN.match(label)
    return RESTRICTION_BY_FAMILY[family_match[1]] if family_match else UNKNOWN_LICENSE


def evaluate_license_expression(text: str, start: int = 0) -> LicenseTerms | None:
    """Evaluate the license expression at offset ``start``, returning None if it is malformed.

    OR lets the licensee choose, so it takes the least restrictive operand; AND takes the most restrictive.
    A WITH exception downgrades copyleft to weak copyleft.
    """
    postfix, end = _to_postfix(text, start)
    if not postfix:
        return None
    labels, stack = [], []
    for index, token in enumerate(postfix):
        if token == "with":
            if not _PRECEDENCE.keys().isdisjoint(postfix[index - 2 : index]):
                return None
            del labels[-1], stack[-1]
            stack[-1] = WEAK_COPYLEFT if stack[-1] == COPYLEFT else stack[-1]
        elif token in _PRECEDENCE:
            stack[-2:] = [(min if token == "or" else max)(stack[-2:])]
        else:
            labels.append(re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", token))
            stack.append(get_restriction_score(labels[-1]))
    return LicenseTerms(frozenset(labels), stack[0], end)


def _to_postfix(text: str, start: int) -> tuple[list[str], int]:
    """Convert an expression to postfix with the shunting-yard algorithm, returning the tokens and end offset.

    Parsing stops before the first token that cannot continue the expression. Malformed input returns no tokens.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    while match := _TOKEN_PATTERN.match(text, start):
        token = match[1].lower()
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            output.extend(iter(operator_stack.pop, "("))
            depth -= 1
        else:
            break
        start = match.end()
    return [] if expects_operand or depth else output + operator_stack[::-1], start
