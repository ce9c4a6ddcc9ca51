"""Text column functions: CSV records held in one string, white space, tokens.

All of these are built-in Spark SQL expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field followed by its comma. A field that starts with a double quote runs to
# the next lone quote ("" inside is one quote); any other field runs to the next comma
# and may hold literal quotes after its first character. Possessive quantifiers keep
# very long lines linear.
_FIELD = r'("(?:[^"]++|"")*+"|[^",][^,]*+|)'
_RECORD = r'^(?:' + _FIELD + r',)++$'

# White space as Python's str.isspace sees it: Unicode White_Space plus the four
# ASCII information separators.
WS_CLASS = r'[\s\x1c-\x1f]'
_WS_ONLY = r'(?U)^' + WS_CLASS + r'*+$'
_WS_EDGES = r'(?U)^' + WS_CLASS + r'++|' + WS_CLASS + r'++$'

# A token is a maximal run of letters and digits.
_TOKEN_SEP = r'[^\p{L}\p{Nd}]+'


def csv_record_status(line: Column) -> Column:
    """'blank', 'bad_quote' or 'ok' for a line holding one comma-separated record."""
    return (F.when(line.rlike(_WS_ONLY), F.lit("blank"))
             .when(F.concat(line, F.lit(",")).rlike(_RECORD), F.lit("ok"))
             .otherwise(F.lit("bad_quote")))


def csv_record_fields(line: Column) -> Column:
    """The fields of a well-formed record line, unquoted, with empty fields kept."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD + ","), 1)
    return F.transform(raw, _unquote)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def strip_ws(text: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks, Unicode spaces) at both ends."""
    return F.regexp_replace(text, _WS_EDGES, "")


def tokens(text: Column) -> Column:
    """Lower-cased runs of letters and digits, in order, empties dropped."""
    return F.filter(F.split(F.lower(text), _TOKEN_SEP), lambda t: t != "")


def ingredient_tokens(ingredients: Column) -> Column:
    """Distinct tokens over all ingredients of a recipe; null ingredients have none."""
    return F.array_distinct(F.flatten(F.transform(F.array_compact(ingredients), tokens)))


def ingredient_terms(ingredients: Column) -> Column:
    """Distinct whole lower-cased ingredients of a recipe (no trimming), nulls left out."""
    return F.array_distinct(F.transform(F.array_compact(ingredients), F.lower))


def strip_outer_quotes(text: Column) -> Column:
    """Remove one pair of surrounding double quotes, when the value has both."""
    return F.when((F.length(text) >= 2) & text.startswith('"') & text.endswith('"'),
                  F.substring(text, 2, F.length(text) - 2)).otherwise(text)
