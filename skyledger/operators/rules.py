"""Data quality rules, each defined by an error code and a failure condition."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.values import is_blank

CODE_SEPARATOR = "|"


@dataclass(frozen=True)
class Rule:
    code: str
    condition: Column
    # Null-safe conditions are not wrapped in coalesce, which would prevent predicate pushdown.
    handles_nulls: bool = False

    @property
    def fails(self) -> Column:
        """Whether a row fails the rule. Never null: a null condition counts as a pass."""
        return (
            self.condition
            if self.handles_nulls
            else F.coalesce(self.condition, F.lit(False))
        )


def required(code: str, column: str) -> Rule:
    """Build a rule that rejects blank values."""
    return Rule(code, is_blank(column), handles_nulls=True)


def in_range(code: str, column: str, low: float, high: float) -> Rule:
    """Build a rule that rejects null, NaN and values outside the inclusive range [`low`, `high`]."""
    value = F.col(column)
    return Rule(code, value.isNull() | ~value.between(low, high), handles_nulls=True)


def fails_any(rules: Sequence[Rule]) -> Column:
    return reduce(or_, (rule.fails for rule in rules), F.lit(False))


def failed_codes(rules: Sequence[Rule]) -> Column:
    """Concatenate the codes of all failed rules in rule order. The result is empty if the row passes."""
    return F.concat_ws(
        CODE_SEPARATOR, *[F.when(rule.fails, rule.code) for rule in rules]
    )
