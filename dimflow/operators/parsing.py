"""Parse raw CSV lines into typed flat rows, assigning a status to every line.

Spark's CSV reader repairs stray quotes and cannot distinguish a quoted empty field from a missing one, so
it would load malformed lines with incorrect names. The patterns here accept only well-formed lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.rules import any_of
from dimflow.tables import FLAT_ROW_TYPES, TEXT

PARSED = "parsed"
SKIPPED = "skipped"
MALFORMED = "malformed"

HEADER = ",".join(FLAT_ROW_TYPES)

# Possessive quantifiers never backtrack, so matching takes linear time and cannot overflow the stack on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `status` and the seven flat columns to `lines`. The flat columns are null unless parsing succeeds.

    Empty lines and headers are skipped. A line is valid if it has exactly seven fields, each either free of
    double quotes or fully quoted with inner quotes doubled, and its numeric fields are 32-bit integers.
    An unquoted empty field becomes null. Load validation rules are not applied.
    """
    text = F.col("line_text")
    split_df = lines.withColumn("fields", _split_fields(text))
    unquoted_df = split_df.withColumns(
        {
            name: _unquote(F.get("fields", index))
            for index, name in enumerate(FLAT_ROW_TYPES)
        }
    )

    numeric_cols = {
        name: f"{name}_value" for name, dtype in FLAT_ROW_TYPES.items() if dtype != TEXT
    }
    typed_df = unquoted_df.withColumns(
        {
            value_col: _parse_integer(F.col(name)).cast(FLAT_ROW_TYPES[name])
            for name, value_col in numeric_cols.items()
        }
    )
    has_invalid_number = F.expr(
        any_of(
            f"{name} IS NOT NULL AND {value_col} IS NULL"
            for name, value_col in numeric_cols.items()
        )
    )
    status = (
        F.when(text.isin("", HEADER), SKIPPED)
        .when(
            (F.array_size("fields") == len(FLAT_ROW_TYPES)) & ~has_invalid_number,
            PARSED,
        )
        .otherwise(MALFORMED)
    )
    value_exprs = [
        f"if(status = '{PARSED}', {numeric_cols.get(name, name)}, NULL) AS {name}"
        for name in FLAT_ROW_TYPES
    ]
    return typed_df.withColumn("status", status).selectExpr(
        *lines.columns, "status", *value_exprs
    )


def _split_fields(line: Column) -> Column:
    """Split a line into raw fields, or return null if its quoting is invalid. Most lines contain no quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))
