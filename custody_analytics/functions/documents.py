"""JSON documents held as text, and columns that are computed once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_document(text: Column, fields: str) -> Column:
    """The text read as one JSON object with these fields, as a struct; null for any other text.

    Text after the object, a second object and single quotes make it null. Of a repeated key the last
    value counts. The text is read as part of a larger object, so its end is checked too.
    """
    holder = F.concat(F.lit('{"document": '), text, F.lit(', "end": 1}'))
    read = F.from_json(holder, f"document struct<{fields}>, end int", {"allowSingleQuotes": "false"})
    return read["document"]


def is_json_object(text: Column) -> Column:
    """True when the text is one well-formed JSON object and nothing else."""
    return F.coalesce(json_document(text, "`` string").isNotNull(), F.lit(False))


def is_json_array(text: Column) -> Column:
    """True when the text is one well-formed JSON array and nothing else."""
    holder = F.concat(F.lit('{"document": '), text, F.lit(', "end": 1}'))
    read = F.from_json(holder, "document array<string>, end int", {"allowSingleQuotes": "false"})
    return F.coalesce((read["end"] == 1) & read["document"].isNotNull(), F.lit(False))


def json_value(text: Column) -> Column:
    """The text read as one JSON value of any kind; null if it is not one or if more follows."""
    holder = F.concat(F.lit('{"document": '), text, F.lit(', "end": 1}'))
    read = F.from_json(holder, "document variant, end int", {"allowSingleQuotes": "false"})
    return F.when(read["end"] == 1, read["document"])


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later filters and projections read instead of computing it again.

    The optimiser copies the expressions of a projection into the filters above it, but not those of a
    generator, so a generator of one row keeps costly parsing to one evaluation per row.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
