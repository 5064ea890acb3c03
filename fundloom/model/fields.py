"""Column definitions that declare their source leaves, so that only those leaves are parsed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from fundloom.model.events import ALLOCATIONS, RESULTS, get_leaf_tags

FUND_LEAVES = (*get_leaf_tags(ALLOCATIONS), *get_leaf_tags(RESULTS))


@dataclass(frozen=True)
class Field:
    """A named column computed from parsed leaves.

    ``sources`` are leaf columns or their struct fields, such as ``Status.code``. ``rule`` takes one
    Column per source; if omitted, the single source is used as is. ``default`` replaces null.
    """

    name: str
    sources: tuple[str, ...]
    rule: Callable[..., Column] | None = None
    default: str | None = None

    @property
    def tags(self) -> list[str]:
        return [source.partition(".")[0] for source in self.sources]

    @property
    def per_fund(self) -> bool:
        """Whether the value can vary across an event's fund rows."""
        return any(tag in FUND_LEAVES for tag in self.tags)

    @property
    def per_event(self) -> bool:
        """Whether the value can vary across events but is constant across an event's fund rows."""
        return bool(self.sources) and not self.per_fund

    def column(self, resolve_source: Callable[[str], Column] = col) -> Column:
        """Build the column expression, using ``resolve_source`` to map each source to a Column."""
        if not self.sources:
            return lit(self.default)
        inputs = [resolve_source(source) for source in self.sources]
        value = self.rule(*inputs) if self.rule else inputs[0]
        return value if self.default is None else coalesce(value, lit(self.default))

    def named(self, name: str) -> Field:
        return replace(self, name=name)

    def or_else(self, default: str) -> Field:
        return replace(self, default=default)


def field(
    name: str,
    *sources: str,
    rule: Callable[..., Column] | None = None,
    default: str | None = None,
) -> Field:
    """Create a field from sources given as positional arguments."""
    return Field(name, sources, rule, default)


def constant_field(name: str, value: str) -> Field:
    """Create a field with a constant string value."""
    return Field(name, (), default=value)


def derived_field(
    name: str, input_fields: Sequence[Field], rule: Callable[..., Column]
) -> Field:
    """Create a field that applies ``rule`` to the values of other fields."""
    sources = tuple(dict.fromkeys(source for f in input_fields for source in f.sources))

    def apply_rule(*leaves: Column) -> Column:
        columns_by_source = dict(zip(sources, leaves))
        return rule(*(f.column(columns_by_source.get) for f in input_fields))

    return Field(name, sources, apply_rule)


def conditional_field(condition: Field, then: Field, otherwise: Field) -> Field:
    """Create a when/otherwise field that takes its name from ``otherwise``."""
    input_fields = [condition, then, otherwise]
    return derived_field(
        otherwise.name, input_fields, lambda cond, a, b: when(cond, a).otherwise(b)
    )


def get_source_tags(fields: Iterable[Field]) -> list[str]:
    """Return the distinct tags that must be parsed to compute the fields."""
    return list(dict.fromkeys(tag for f in fields for tag in f.tags))


def to_columns(fields: Iterable[Field]) -> list[Column]:
    """Convert fields to aliased columns for ``select``."""
    return [f.column().alias(f.name) for f in fields]
