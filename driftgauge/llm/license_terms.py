"""Licence reuse scores, and evaluation of SPDX licence expressions such as ``MIT OR (GPL-2.0 WITH ...)``."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

UNKNOWN = "unknown"

REUSE_SCORES = {
    "public-domain": 1.0,
    "cc0": 1.0,
    "unlicense": 1.0,
    "0bsd": 1.0,
    "mit": 0.9,
    "isc": 0.9,
    "bsd": 0.9,
    "zlib": 0.9,
    "apache": 0.9,
    "cc-by": 0.8,
    "mpl": 0.6,
    "epl": 0.6,
    "lgpl": 0.6,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "gpl": 0.4,
    "agpl": 0.3,
    "cc-by-nd": 0.2,
    "cc-by-nc": 0.1,
    "proprietary": 0.0,
}
"""The default policy: a reuse score per licence family, where higher is more permissive. Unlisted families score 0."""

LINKING_EXCEPTIONS = ("autoconf", "bison", "classpath", "font", "gcc", "llvm")
"""Exceptions that make a copyleft licence about as permissive as the LGPL."""

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(rb"[ \t]*([()]|[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?)")


@dataclass(frozen=True)
class LicenseTerms:
    """The licence families (``labels``) and reuse score (``freedom``) of a notice or expression."""

    labels: frozenset[str]
    freedom: float


def resolve_family(identifier: str, policy: Mapping[str, float]) -> str:
    """Return the identifier's family by longest prefix match, e.g. ``cc-by-nc`` for ``cc-by-nc-sa-4.0``."""
    matching = (
        name for name in policy if f"{identifier.rstrip('+')}-".startswith(f"{name}-")
    )
    return max(matching, key=len, default=UNKNOWN)


def get_license_terms(label: str, policy: Mapping[str, float]) -> LicenseTerms:
    return LicenseTerms(frozenset([label]), policy.get(label, 0.0))


def to_postfix(data: bytes, start: int = 0) -> list[str]:
    """Convert the lower-case expression at ``start`` to postfix using the shunting-yard algorithm.

    Parsing stops at the end of the line or at the first token that cannot continue the expression,
    such as a comment terminator. Raises ``ValueError`` if the expression is incomplete at that point.
    """
    output, operator_stack = [], []
    expects_operand, depth = True, 0
    while match := _TOKEN_PATTERN.match(data, start):
        token, start = match[1].decode(), match.end()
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
    if expects_operand or depth:
        raise ValueError("The licence expression is incomplete.")
    return output + operator_stack[::-1]


def evaluate_postfix(
    postfix: list[str], policy: Mapping[str, float] = REUSE_SCORES
) -> LicenseTerms:
    """Evaluate a postfix expression: ``OR`` takes the higher score, ``AND`` the lower, and ``WITH`` may raise it."""

    def as_terms(operand: str | LicenseTerms) -> LicenseTerms:
        return (
            get_license_terms(resolve_family(operand, policy), policy)
            if isinstance(operand, str)
            else operand
        )

    stack: list[str | LicenseTerms] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), as_terms(stack.pop())
        if token != "with":
            right = as_terms(right)
            combine_scores = max if token == "or" else min
            stack.append(
                LicenseTerms(
                    left.labels | right.labels,
                    combine_scores(left.freedom, right.freedom),
                )
            )
        elif not isinstance(right, str):
            raise ValueError("WITH must be followed by the name of an exception.")
        elif (
            left.labels <= {"gpl", "agpl"}
            and right.partition("-exception")[0] in LINKING_EXCEPTIONS
        ):
            stack.append(
                LicenseTerms(left.labels, max(left.freedom, policy.get("lgpl", 0.0)))
            )
        else:
            stack.append(left)
    return as_terms(stack.pop())
