"""A plain-Python statement of the export-line rules, used as the brute-force check."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

INT = re.compile(r"^\s*[+-]?[0-9]+\s*$", re.ASCII)
EXP = re.compile(r"^\s*[+-]?([0-9]*)(?:\.([0-9]*))?[eE][+-]?[0-9]+\s*$", re.ASCII)
FIELDS = {"transactions": 15, "blocks": 19, "contracts": 6, "scams": 8}


def int_value(s):
    if s is None or not INT.match(s):
        return None
    v = int(s.strip())
    return v if -(2**63) <= v < 2**63 else None


def amount_value(s):
    if s is None:
        return None
    if INT.match(s):
        v = int(s.strip())
    else:
        m = EXP.match(s)
        if not m or not (m.group(1) or m.group(2)):
            return None
        try:
            d = Decimal(s.strip())
        except InvalidOperation:
            return None
        if d != d.to_integral_value():
            return None
        v = int(d)
    return v if abs(v) < 10**38 else None


def reason(source, line):
    f = line.split(",")
    if source not in FIELDS:
        return "unknown_source"
    if len(f) != FIELDS[source]:
        return "field_count"
    if source == "transactions" and int_value(f[11]) is None:
        return "bad_time"
    if source == "blocks" and int_value(f[12]) is None:
        return "bad_size"
    if source == "transactions" and (
        int_value(f[8]) is None or amount_value(f[7]) is None or amount_value(f[9]) is None
    ):
        return "bad_amount"
    return None


def text(s):
    return None if s == "" else s


TX_KINDS = ["s", "i", "s", "i", "i", "s", "s", "a", "i", "a", "s", "i", "i", "i", "i"]
BLOCK_KINDS = ["i", "s", "s", "s", "s", "s", "s", "s", "s", "s", "a", "a", "i", "s", "i", "i", "i", "i", "i"]
SCAM_KINDS = ["i", "s", "s", "s", "s", "s", "s", "s"]


def typed(fields, kinds):
    out = []
    for f, k in zip(fields, kinds):
        if k == "s":
            out.append(text(f))
        elif k == "i":
            out.append(int_value(f))
        else:
            out.append(amount_value(f))
    return out


def parse(source, line):
    f = line.split(",")
    if source == "transactions":
        return typed(f, TX_KINDS)
    if source == "blocks":
        return typed(f, BLOCK_KINDS)
    if source == "scams":
        return typed(f, SCAM_KINDS)
    flag = {"true": True, "false": False}
    return [f[0], f[1], [f[2]] if f[2] != "" else None, flag.get(f[3]), flag.get(f[4]), int_value(f[5])]
