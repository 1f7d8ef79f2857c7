"""A plain-Python statement of the activity decode rule, used to check the Spark one.

It is deliberately naive: one record at a time with the standard ``json`` module.
"""

from __future__ import annotations

import json
import re

NUMERIC = ["timeStamp", "productId", "userId", "retailPrice", "productDiscountPct",
           "cartDiscountPct", "actionCode", "marginPct"]
FIELDS = ["timeStamp", "productId", "userId", "referrer", "retailPrice", "productDiscountPct",
          "cartDiscountPct", "actionCode", "marginPct"]
_BLANK = re.compile(r"[ \t\r\n]*")


def _reject_constant(name):
    raise ValueError(name)


class Pairs(list):
    """The (key, value) pairs of one JSON object, in order, repeats kept."""


_DECODER = json.JSONDecoder(object_pairs_hook=Pairs, parse_constant=_reject_constant)


def _first_value(text: str):
    s = text.lstrip(" \t\r\n")
    return _DECODER.raw_decode(s)[0]


def _in_range(name, v) -> bool:
    if isinstance(v, bool) or not isinstance(v, int):
        return False
    bits = 64 if name == "timeStamp" else 32
    return -(1 << (bits - 1)) <= v < (1 << (bits - 1))


def _plain(v):
    if isinstance(v, Pairs):
        return {k: _plain(x) for k, x in v}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def _json_text(v) -> str:
    return json.dumps(_plain(v), separators=(",", ":"), ensure_ascii=False)


def decode(text):
    """(reason, fields) for one message value given as text or None."""
    if text is None or _BLANK.fullmatch(text):
        return "empty", None
    try:
        pairs = _first_value(text)
    except ValueError:
        try:
            pairs = _first_value(text.replace("'", '"'))
        except ValueError:
            return "not_object", None
        return ("bad_type", None) if isinstance(pairs, Pairs) else ("not_object", None)
    if not isinstance(pairs, Pairs):
        return "not_object", None
    for k, v in pairs:
        if k in NUMERIC and v is not None and not _in_range(k, v):
            return "bad_type", None
    obj = {}
    for k, v in pairs:
        obj[k] = v
    if any(obj.get(n) is None for n in NUMERIC) or "referrer" not in obj:
        return "missing_field", None
    ref = obj["referrer"]
    if ref is not None and not isinstance(ref, str):
        ref = _json_text(ref)
    fields = {n: obj[n] for n in NUMERIC}
    fields["referrer"] = ref
    return None, fields
