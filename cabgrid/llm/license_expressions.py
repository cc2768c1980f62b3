"""Parse SPDX license expressions with the shunting-yard algorithm and score their openness."""

import re

UNKNOWN = "unknown"
# How freely text under each license family may be reused, from 0 (not at all) to 1.
OPENNESS_SCORES = {
    **dict.fromkeys(
        ("apache", "bsd", "cc-by", "cc0", "isc", "mit", "unlicense", "zlib"), 1.0
    ),
    **dict.fromkeys(("cc-by-sa", "epl", "lgpl", "mpl"), 0.7),
    UNKNOWN: 0.5,
    **dict.fromkeys(("agpl", "gfdl", "gpl"), 0.4),
    **dict.fromkeys(("cc-by-nc", "cc-by-nd"), 0.2),
    "proprietary": 0.0,
}
# SPDX exceptions that allow linking. With one of these, a strong copyleft license scores as weak copyleft.
_LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall-note",
)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_FAMILY_PATTERN = re.compile(
    rf"\d*({'|'.join(sorted(OPENNESS_SCORES, key=len, reverse=True))})(?![a-z])"
)


def get_license_family(identifier: str) -> str:
    """Return the license family of a lowercase identifier, such as `gpl` for `gpl-3.0-or-later`."""
    match = _FAMILY_PATTERN.match(identifier)
    return match[1] if match else UNKNOWN


def to_postfix(expression: str) -> list[str]:
    """Return lowercase identifiers and operators in postfix order. Raise ValueError on malformed input.

    WITH binds tighter than AND, and AND tighter than OR. WITH takes one license and one exception.
    """
    output = []
    operator_stack = []
    prev_tokens = ["(", "("]
    for token in re.findall(r"[()]|[^\s()]+", expression.lower()):
        if (prev_tokens[-1] in ("(", *_PRECEDENCE)) == (token in (")", *_PRECEDENCE)):
            raise ValueError(f"{token!r} is out of place in {expression!r}")
        if (prev_tokens[-1], token) in (("with", "("), (")", "with")) or prev_tokens[
            -2
        ] == token == "with":
            raise ValueError(
                f"WITH takes one licence and one exception in {expression!r}"
            )
        if token == "(":
            operator_stack.append(token)
        elif token == ")" or token in _PRECEDENCE:
            while operator_stack and _PRECEDENCE.get(
                operator_stack[-1], -1
            ) >= _PRECEDENCE.get(token, 0):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
            elif not operator_stack or operator_stack.pop() != "(":
                raise ValueError(f"a bracket is never opened in {expression!r}")
        else:
            output.append(token)
        prev_tokens = [prev_tokens[-1], token]
    if prev_tokens[-1] in ("(", *_PRECEDENCE) or "(" in operator_stack:
        raise ValueError(f"{expression!r} is incomplete")
    return output + operator_stack[::-1]


def evaluate(expression: str) -> tuple[float, set[str]]:
    """Return an expression's openness score and license labels. OR takes the max score, AND the min."""
    stack: list[tuple[float, set[str], str]] = []
    for token in to_postfix(expression):
        if token not in _PRECEDENCE:
            stack.append(
                (
                    OPENNESS_SCORES[get_license_family(token)],
                    {get_license_family(token)},
                    token,
                )
            )
            continue
        (right_score, right_labels, right_token), (left_score, left_labels, _) = (
            stack.pop(),
            stack.pop(),
        )
        if token != "with":
            stack.append(
                (
                    (max if token == "or" else min)(left_score, right_score),
                    left_labels | right_labels,
                    token,
                )
            )
        elif left_labels <= {"agpl", "gpl"} and right_token.startswith(
            _LINKING_EXCEPTIONS
        ):
            stack.append((OPENNESS_SCORES["lgpl"], left_labels, token))
        else:
            stack.append((left_score, left_labels, token))
    return stack[0][:2]
