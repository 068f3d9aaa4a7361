"""Parse formulas and compile them to Spark column expressions.

Formulas are user input from analysts, so they are never executed as Python or SQL. They may contain
decimal numbers, identifiers, ``+ - * /``, unary minus, parentheses and functions that the caller
allows; anything else is rejected. No recursion is used, so length and nesting depth are unlimited.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from hashlib import sha256
from itertools import chain
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    arrays_zip,
    coalesce,
    lit,
    split,
    try_divide,
    when,
)

# A maximal run of letters, digits and underscores that does not start with a digit.
NAME_PATTERN = "(?<![A-Za-z0-9_])[A-Za-z_][A-Za-z0-9_]*"

# Token patterns for the two parser states: expecting an operand, and after an operand.
_OPERAND = re.compile(
    r" *(?:(?P<function>[A-Za-z_]\w*+|) *\(|(?P<value>[A-Za-z_]\w*|\d+\.?\d*|\.\d+)|-)",
    re.ASCII,
)
_AFTER_OPERAND = re.compile(
    r" *(?:(?P<sign>[-+*/])|(?:, *(?P<size>\d{1,9}) *)?\))", re.ASCII
)

_OPERATORS = {"+": operator.add, "-": operator.sub, "*": operator.mul, "/": try_divide}
_PRECEDENCE = {"+": 1, "-": 1, "*": 2, "/": 2}
_NEGATION_PRECEDENCE = 3
_MAX_NESTING_DEPTH = 32


class FormulaError(ValueError):
    """Raised when a formula is malformed or has a circular dependency."""


class Call(NamedTuple):
    """A function call in a formula, with an integer size argument if the function takes one."""

    function: str
    argument: Arithmetic
    size: int | None


class Arithmetic:
    """An arithmetic expression stored as tokens in postfix order."""

    def __init__(self, postfix: Sequence[str]) -> None:
        self._postfix = postfix
        self.names = tuple(dict.fromkeys(filter(str.isidentifier, postfix)))

    def column(self, resolve: Callable[[str], Column]) -> Column:
        """Compile to a Column, looking up names with ``resolve``. Division by zero yields null."""
        operands = {
            token: resolve(token) if token.isidentifier() else lit(float(token))
            for token in dict.fromkeys(self._postfix)
            if token not in _OPERATORS
        }
        return _evaluate([operands.get(token, token) for token in self._postfix])


class Expression(Arithmetic):
    """A parsed and validated formula.

    ``functions`` maps each allowed function to whether it takes a size argument. Each call is
    replaced by a generated identifier defined in ``calls``; identical calls share an identifier.
    """

    def __init__(
        self, text: str, functions: Mapping[str, bool] = MappingProxyType({})
    ) -> None:
        self.calls: dict[str, Call] = {}
        source, pos, expected = f"{text})", 0, _OPERAND
        postfix: list[str] = []
        # One frame per open parenthesis: (function name, start index in postfix, operator stack).
        frames: list[tuple[str, int, list[tuple[int, str]]]] = [("", 0, [])]
        while frames and (token := expected.match(source, pos)):
            pos, (function, start, operator_stack) = token.end(), frames[-1]
            if expected is _AFTER_OPERAND:
                precedence = _PRECEDENCE.get(token["sign"], 0)
                while operator_stack and operator_stack[-1][0] >= precedence:
                    postfix.append(operator_stack.pop()[1])
                if token["sign"]:
                    operator_stack.append((precedence, token["sign"]))
                    expected = _OPERAND
                    continue
                size = token["size"] and int(token["size"])
                if size == 0 or {"": False, **functions}.get(function) != bool(size):
                    raise FormulaError(
                        f"Unsupported function or arguments in formula {text!r}"
                    )
                if function:
                    postfix[start:] = [self._define(function, postfix[start:], size)]
                frames.pop()
            elif token["value"]:
                postfix.append(token["value"])
                expected = _AFTER_OPERAND
            elif token["function"] is not None:
                frames.append((token["function"], len(postfix), []))
            else:
                postfix.append("0")
                operator_stack.append((_NEGATION_PRECEDENCE, "-"))
        if frames or pos < len(source):
            raise FormulaError(f"Malformed formula {text!r}")
        super().__init__(postfix)

    def _define(self, function: str, argument: list[str], size: int | None) -> str:
        name = f"_{function}_{sha256(repr((argument, size)).encode()).hexdigest()[:16]}"
        self.calls[name] = Call(function, Arithmetic(argument), size)
        return name


def _evaluate(postfix: Sequence[Column | str]) -> Column:
    """Build a nested Column expression from postfix tokens.

    Fall back to a fold for deeply nested expressions, which would overflow the planner's stack.
    """
    stack: list[tuple[Column, int]] = []
    for token in postfix:
        if isinstance(token, Column):
            stack.append((token, 0))
            continue
        (left, left_depth), (right, right_depth) = stack[-2:]
        if (depth := max(left_depth, right_depth) + 1) > _MAX_NESTING_DEPTH:
            return _evaluate_as_fold(postfix)
        stack[-2:] = [(_OPERATORS[token](left, right), depth)]
    return stack[0][0]


def _evaluate_as_fold(postfix: Sequence[Column | str]) -> Column:
    """Evaluate postfix tokens in order as a fold over an array, which keeps the plan flat."""

    def apply_step(stack: Column, step: Column) -> Column:
        branches = (
            when(step["sign"] == symbol, operation(stack[1], stack[0]))
            for symbol, operation in _OPERATORS.items()
        )
        reduced = array_prepend(F.slice(stack, 3, F.size(stack)), coalesce(*branches))
        pushed = array_prepend(stack, step["operand"])
        return when(step["sign"] == "", pushed).otherwise(reduced)

    null = lit(None)
    symbols = split(
        lit(" ".join(token if isinstance(token, str) else "" for token in postfix)), " "
    )
    operands = array(*[null if isinstance(token, str) else token for token in postfix])
    steps = arrays_zip(symbols, operands).cast(
        "array<struct<sign: string, operand: double>>"
    )
    return aggregate(steps, array().cast("array<double>"), apply_step)[0]


def total(values: Iterable[Column]) -> Column:
    """Sum any number of columns from left to right. The result is null if any value is null."""
    return _evaluate([lit(0.0), *chain.from_iterable((value, "+") for value in values)])


def evaluation_layers(dependencies: Mapping[str, Iterable[str]]) -> list[list[str]]:
    """Topologically sort definitions into layers.

    Each layer depends only on earlier layers or on undefined names. Definitions that are part of
    a cycle, or depend on one, are omitted.
    """
    sorter = TopologicalSorter(
        {name: dependencies.keys() & inputs for name, inputs in dependencies.items()}
    )
    with suppress(CycleError):
        sorter.prepare()
    layers = []
    while ready := sorted(sorter.get_ready()):
        layers.append(ready)
        sorter.done(*ready)
    return layers
