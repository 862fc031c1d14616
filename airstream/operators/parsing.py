"""Parse a column of JSON objects once, however many filters read the parsed value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parsed_list(json_text: Column, kind: T.DataType) -> Column:
    """The text read as the first element of a JSON list whose second element is null.

    The parser ignores whatever follows a complete value. Inside a list, text
    after the object breaks the list or changes its length instead.
    """
    return F.from_json(F.concat(F.lit("["), json_text, F.lit(",null]")), T.ArrayType(kind))


def only_object(parsed: Column) -> Column:
    """The object of a `parsed_list`; NULL unless the text was one value and nothing else."""
    return F.when(F.size(parsed) == 2, parsed[0])


def parse_once(df: DataFrame, keep: tuple[str, ...] | list[str], json_text: Column, kind: T.DataType,
               name: str) -> DataFrame:
    """`keep` columns plus the JSON object parsed as `kind`, produced as a generator output.

    The object is NULL when the text is not exactly one JSON value of that kind.

    Catalyst substitutes a projected expression into every filter it pushes
    below the projection, so a filter on parsed members would run the
    parser again (once per pruned variant it references) ahead of the
    projection that parses for the output. A generator's output is not
    substituted: a one-element explode keeps every row, including those
    whose parse is NULL, and each value is parsed exactly once.
    """
    once = df.select(*keep, F.explode(F.array(parsed_list(json_text, kind))).alias(name))
    return once.select(*keep, only_object(F.col(name)).alias(name))
