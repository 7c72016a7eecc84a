"""Naming columns, combining conditions and reusing expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, reduce, wraps
from itertools import chain
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, octet_length, stack, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

ColumnLike = Column | str
Built = TypeVar("Built")

_VARIABLE_LENGTH_TYPES = (
    StringType,
    BinaryType,
    ArrayType,
    MapType,
    StructType,
    VariantType,
)


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Reuse the expressions that ``build`` returns for the same hashable arguments.

    Every operator in an expression is a call into the JVM. For the scoring rules that adds up to
    about a second, which each stage, delivery and streaming batch would otherwise pay again.
    """

    @lru_cache(maxsize=128)
    def remembered(context: SparkContext, *args, **kwargs) -> Built:
        return build(*args, **kwargs)

    @wraps(build)
    def for_this_context(*args, **kwargs) -> Built:
        return remembered(SparkContext.getOrCreate(), *args, **kwargs)

    return for_this_context


def as_column(column: ColumnLike) -> Column:
    return col(column) if isinstance(column, str) else column


def backticked(name: str) -> str:
    """``name`` as a SQL identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """``text`` as a SQL string, whatever characters it holds."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"
    )


def quoted_col(name: str) -> Column:
    """The top-level column called ``name``, even if that holds dots or backticks."""
    return col(backticked(name))


def estimate_row_bytes(schema: StructType) -> Column:
    """About the memory that a row takes: eight bytes a column, and longer values as text."""
    longer = (
        quoted_col(field.name)
        for field in schema
        if isinstance(field.dataType, _VARIABLE_LENGTH_TYPES)
    )
    lengths = (coalesce(octet_length(value.cast("string")), lit(0)) for value in longer)
    return reduce(operator.add, lengths, lit(8 * len(schema)).cast("long"))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*names: str) -> Column:
    """True where none of the columns is null. Unlike ``dropna``, this reaches the file scan."""
    return all_of(col(name).isNotNull() for name in names)


def is_true(condition: Column) -> Column:
    """``condition`` with an unknown outcome counted as false."""
    return coalesce(condition, lit(False))


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """The value of the first ``(condition, value)`` whose condition is true."""
    chain = None
    for condition, value in cases:
        chain = (
            when(condition, value) if chain is None else chain.when(condition, value)
        )
    return lit(otherwise) if chain is None else chain.otherwise(otherwise)


def stack_rows(*rows: Sequence[Column]) -> Column:
    """A generator that turns each input row into ``rows``."""
    return stack(lit(len(rows)), *chain.from_iterable(rows))
