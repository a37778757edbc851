"""Column expressions over whole texts, built from Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of characters other than space and the controls 9 to 13.
GAP = r"[\x20\x09-\x0D]+"
NOT_GAP = r"[^\x20\x09-\x0D]"

#: Name of the struct that carries an input row through an operator.
ROW = "_row"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    return F.filter(F.split(text, GAP), lambda w: w != "")


def total(values: Column) -> Column:
    """Sum of an array of whole numbers; 0 for an empty one."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def pack(docs: DataFrame, text: str = "text") -> DataFrame:
    """The row as one struct, beside its text with null read as empty.

    Working columns then never clash with the input's own names.
    """
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias(ROW),
                       F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))


def unpack(df: DataFrame, columns: list[str], results: dict[str, Column]) -> DataFrame:
    """The input's columns, then ``results``; a result replaces a column of its name."""
    taken = {name.lower() for name in results}
    kept = [F.col(ROW).getField(c).alias(c) for c in columns if c.lower() not in taken]
    return df.select(*kept, *[c.alias(name) for name, c in results.items()])
