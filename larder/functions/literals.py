"""Decoding Python-literal cells (lists and dicts printed by ``str()``) into Spark types.

Most cells are also valid JSON once single quotes are allowed, so the JVM's
``from_json`` decodes them. A cell is trusted to that path only when a strict grammar
check passes first (quoted strings with the escapes both languages read alike,
JSON numbers, no ``None``), because the two languages disagree elsewhere. Every other
non-empty cell (``u'..'`` prefixes, ``\\xa0`` escapes, ``None``, trailing commas...)
goes through ``ast.literal_eval`` in an Arrow-batched pandas UDF, which returns
canonical JSON for the same ``from_json`` call; rows that need no fallback pass the
UDF a null and cost almost nothing there.
"""

from __future__ import annotations

import ast
import json
import sys
import warnings

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.schemas import FLAVOR_AXES, FLAVOR_TYPE

_W = r"[ \t]*+"
_SQ = r"'(?:[^'\\\x00-\x1f]|\\['\"\\])*+'"
_DQ = r'"(?:[^"\\\x00-\x1f]|\\[\'"\\])*+"'
_STR = f"(?:{_SQ}|{_DQ})"
_NUM = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_LIST = rf"\[{_W}(?:{_STR}{_W}(?:,{_W}{_STR}{_W})*+)?\]"


def _dict_of(value: str) -> str:
    pair = rf"{_STR}{_W}:{_W}{value}{_W}"
    return rf"^{_W}\{{{_W}(?:{pair}(?:,{_W}{pair})*+)?\}}{_W}$"


# kind -> (grammar the JVM path accepts, Spark type)
KINDS = {
    "str_list": (rf"^{_W}{_LIST}{_W}$", T.ArrayType(T.StringType())),
    "list_map": (_dict_of(_LIST), T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    "str_map": (_dict_of(_STR), T.MapType(T.StringType(), T.StringType())),
    "flavor": (_dict_of(_NUM), FLAVOR_TYPE),
}

_JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _canonical(kind: str, text: str) -> str | None:
    """JSON text for a Python literal of the expected shape, else None."""
    try:
        # Cells such as '\/' are invalid escapes to Python, which warns on each one
        # while still reading it; the warning is about the data, not the code.
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", SyntaxWarning)
            v = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if kind == "str_list":
        if isinstance(v, list) and all(x is None or isinstance(x, str) for x in v):
            return json.dumps(v)
        return None
    if not isinstance(v, dict) or not all(isinstance(k, str) for k in v):
        return None
    if kind == "str_map":
        if all(isinstance(x, str) for x in v.values()):
            return json.dumps(v)
        return None
    if kind == "list_map":
        if all(isinstance(x, list) and all(isinstance(s, str) for s in x) for x in v.values()):
            return json.dumps(v)
        return None
    if kind == "flavor":
        out = {}
        for axis in FLAVOR_AXES:
            x = v.get(axis)
            if x is None:
                out[axis] = None
            elif _is_number(x):
                out[axis] = float(x)
            else:
                return None
        return json.dumps(out)
    raise ValueError(kind)


def _fallback(kinds: list[str]):
    """A function of one text column per kind, which decodes all of them in one pass."""
    @F.pandas_udf(T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(kinds))]))
    def decode(*texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({f"c{i}": pd.Series([None if t is None else _canonical(kind, t) for t in column], dtype=object)
                             for i, (kind, column) in enumerate(zip(kinds, texts))})
    # Spark moves filters below a deterministic function, where every cell would be decoded again.
    return decode.asNondeterministic()


# Ship this module's code with the UDFs, so Python workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_literal_columns(df: DataFrame, specs: dict[str, tuple[Column, str]]) -> DataFrame:
    """Add one decoded column per ``name -> (text column, kind)``.

    A cell that is null, '' or a literal of another shape decodes to null. kinds:
    'str_list' (list of strings, None items kept as null), 'list_map' (dict of string
    lists), 'str_map' (dict of strings), 'flavor' (dict of the six flavor scores, a
    None or missing axis being a null field, other keys ignored).
    """
    staged = []
    for name, (text, kind) in specs.items():
        grammar, dtype = KINDS[kind]
        src = f"_lit_src_{name}"
        fast = f"_lit_fast_{name}"
        df = df.withColumn(src, text)
        t = F.col(src)
        present = t.isNotNull() & (t != "")
        df = df.withColumn(fast, F.from_json(F.when(present & t.rlike(grammar), t),
                                             dtype, _JSON_OPTIONS))
        if isinstance(dtype, T.MapType):  # of a repeated key Python keeps the last value
            keys = F.map_keys(fast)
            df = df.withColumn(fast, F.when(F.size(F.array_distinct(keys)) == F.size(keys), F.col(fast)))
        staged.append((name, kind, dtype, src, fast))
    left = [F.when((F.col(src) != "") & F.col(fast).isNull(), F.col(src)) for _, _, _, src, fast in staged]
    df = df.withColumn("_lit_slow", _fallback([kind for _, kind, *_ in staged])(*left))
    for i, (name, _, dtype, _, fast) in enumerate(staged):
        df = df.withColumn(name, F.coalesce(F.col(fast), F.from_json(F.col(f"_lit_slow.c{i}"), dtype, _JSON_OPTIONS)))
    return df.drop("_lit_slow", *[c for _, _, _, src, fast in staged for c in (src, fast)])
