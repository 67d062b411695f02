"""A plain-Python statement of the strict payload rules, for comparison.

It walks one payload at a time with the standard library's JSON decoder and
is only used by the tests as a brute-force check of the Spark codec.
"""

from __future__ import annotations

import json
import re

_WS = "[ \t\n\r]*"
_DELETE = re.compile(f"{_WS}null{_WS}")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


class _Num:
    def __init__(self, kind, text):
        self.kind, self.text = kind, text


def _reject_constant(name):
    raise ValueError(f"non-standard constant {name}")


_DECODER = json.JSONDecoder(
    object_pairs_hook=lambda pairs: ("object", pairs),
    parse_int=lambda t: _Num("int", t),
    parse_float=lambda t: _Num("float", t),
    parse_constant=_reject_constant,
)


def _is_structured(v):
    return isinstance(v, list) or (isinstance(v, tuple) and v[0] == "object")


def _text(v):
    if v is None:
        return True, None
    if isinstance(v, str):
        return True, v
    if isinstance(v, bool):
        return True, "true" if v else "false"
    if isinstance(v, _Num):
        return True, v.text
    return False, None


def _int32(v):
    if v is None:
        return True, 0
    if isinstance(v, bool) or _is_structured(v):
        return False, None
    if isinstance(v, _Num):
        if v.kind == "int":
            n = int(v.text)
            return (INT_MIN <= n <= INT_MAX), n if INT_MIN <= n <= INT_MAX else None
        d = float(v.text)
        if d < INT_MIN or d > INT_MAX:
            return False, None
        return True, int(d)
    if isinstance(v, str):
        if v in ("", "null"):
            return True, 0
        if re.fullmatch(r"[+-]?[0-9]+", v):
            n = int(v)
            if INT_MIN <= n <= INT_MAX:
                return True, n
        return False, None
    return False, None


def _flag(v):
    if v is None:
        return True, False
    if isinstance(v, bool):
        return True, v
    return False, None


_KINDS = {"text": _text, "int32": _int32, "flag": _flag}


def decode(raw: bytes | None, fields) -> tuple[str, dict | None]:
    """('delete'|'value'|'reject', values) for one payload."""
    if raw is None:
        return "delete", None
    text = raw.decode("utf-8")
    if _DELETE.fullmatch(text):
        return "delete", None
    i = re.match(_WS, text).end()
    if i >= len(text) or text[i] != "{":
        return "reject", None
    try:
        obj, _ = _DECODER.raw_decode(text, i)
    except ValueError:
        return "reject", None
    pairs = dict(obj[1])
    names = [n for n, _ in fields]
    if any(k not in names for k, _ in obj[1]):
        return "reject", None
    out = {}
    for name, kind in fields:
        ok, value = _KINDS[kind](pairs.get(name))
        if not ok:
            return "reject", None
        out[name] = value
    return "value", out
