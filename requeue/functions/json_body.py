"""JSON in and out of the cycle: trigger bodies and event payloads."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _event_name_udf():
    # Built inside a function so the UDF is shipped to Python workers by value
    # and needs nothing but the standard library and pandas there.
    def reject_constant(name):
        raise ValueError(f"not strict JSON: {name}")

    token = re.compile(
        r'''[ \t\n\r]*(?:([\[\]{}:,])|("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")'''
        r'''|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))'''
    )

    def members_of(body):
        # The string members of an object nested too deeply for the standard
        # reader, which recurses; None if the body isn't one strict JSON object.
        at, expect, stack, found, key = 0, "value", [], {}, None
        while expect != "end":
            part = token.match(body, at)
            if not part:
                return None
            at, (sign, text, _) = part.end(), part.groups()
            if expect in ("value", "value or ]") and sign in ("{", "["):
                stack.append(sign)
                expect = "key or }" if sign == "{" else "value or ]"
            elif (expect in ("comma", "value or ]") and sign == "]" and stack[-1] == "[") or (
                expect in ("comma", "key or }") and sign == "}" and stack[-1] == "{"
            ):
                stack.pop()
                expect = "comma" if stack else "end"
                if len(stack) == 1:
                    found[key] = None
            elif expect in ("value", "value or ]") and not sign:
                if not stack:
                    return None
                if len(stack) == 1:
                    found[key] = json.loads(text) if text else None
                expect = "comma"
            elif expect in ("key", "key or }") and text:
                key = json.loads(text) if len(stack) == 1 else key
                expect = "colon"
            elif expect == "colon" and sign == ":":
                expect = "value"
            elif expect == "comma" and sign == ",":
                expect = "key" if stack[-1] == "{" else "value"
            else:
                return None
        return found if body[at:].strip(" \t\n\r") == "" and body.lstrip(" \t\n\r")[0] == "{" else None

    def event_name_of(body):
        # Strict JSON only: double quotes, one value, nothing after it, no NaN
        # or Infinity. Numbers may have any length, so they aren't converted. A repeated member keeps its last value, as json.loads does.
        try:
            doc = json.loads(body, parse_constant=reject_constant, parse_int=len)
        except RecursionError:
            doc = members_of(body)
        except ValueError:
            return None
        if not isinstance(doc, dict):
            return None
        name = doc.get("event_name")
        if not isinstance(name, str):
            return None
        try:
            name.encode("utf-8")
        except UnicodeEncodeError:
            return None
        return name

    def event_names(bodies: pd.Series) -> pd.Series:
        return bodies.map(event_name_of, na_action="ignore").astype(object)

    return F.pandas_udf(event_names, T.StringType())


_trigger_event_name = _event_name_udf()


def trigger_event_name(body: Column) -> Column:
    """The string value of the top-level ``event_name`` member of a posted body.

    NULL unless the whole body (surrounding white space aside) is one strict
    JSON object whose ``event_name`` is a string. Spark's JSON readers accept
    text after the first value and either reject or keep the first of repeated
    members, so this check runs as a vectorised pandas UDF over the trigger log,
    a small table that grows by a few rows a month.
    """
    return _trigger_event_name(body)


def json_text(struct: Column) -> Column:
    """Compact JSON of a struct in field order, keeping NULL fields as ``null``."""
    return F.to_json(struct, {"ignoreNullFields": "false"})


def utf8(text: Column) -> Column:
    """UTF-8 bytes of a string."""
    return F.encode(text, "UTF-8")
