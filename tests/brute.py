"""Plain-Python statements of the rules, row by row, used to check the Spark jobs."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

DECIMAL_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
NON_FINITE = re.compile(r"(?i)^[+-]?(inf|infinity|nan)$")
FORCED = ("PA", "SV", "CL", "NI")
SAFE = ("CR", "US", "MX", "AR", "BR", "CO", "PE", "GT", "HN")


class Bad(Exception):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Bad("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise Bad(name)


def strict_object(text):
    if text is None:
        return None
    try:
        obj = json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_no_constants)
    except (Bad, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def amount_of(v):
    if is_num(v):
        return float(v)
    if isinstance(v, str) and DECIMAL_TEXT.match(v):
        return float(v)
    return None


def order_errors(body, strict=False):
    obj = strict_object(body)
    if obj is None:
        return [(("body",), "json_invalid")]
    errs = []
    for f in ("order_id", "user_id", "country_code", "product", "amount"):
        if f not in obj:
            errs.append((("body", f), "missing"))
            continue
        v = obj[f]
        if f != "amount":
            if not isinstance(v, str):
                errs.append((("body", f), "string_type"))
            elif f == "country_code" and len(v) < 2:
                errs.append((("body", f), "string_too_short"))
            elif f == "country_code" and len(v) > 2:
                errs.append((("body", f), "string_too_long"))
            continue
        if strict and not is_num(v):
            errs.append((("body", f), "float_type"))
            continue
        if not (is_num(v) or isinstance(v, str)):
            errs.append((("body", f), "float_type"))
            continue
        if isinstance(v, str) and NON_FINITE.match(v):
            errs.append((("body", f), "finite_number"))
            continue
        if isinstance(v, str) and not DECIMAL_TEXT.match(v):
            errs.append((("body", f), "float_parsing"))
            continue
        a = amount_of(v)
        if not math.isfinite(a):
            errs.append((("body", f), "finite_number"))
        elif a <= 0:
            errs.append((("body", f), "greater_than"))
    return errs


def validate(intake_rows, strict=False):
    out = []
    for r in intake_rows:
        if not order_errors(r["body"], strict):
            o = strict_object(r["body"])
            out.append(dict(request_id=r["request_id"], ts=r["created_at"], order_id=o["order_id"],
                            user_id=o["user_id"], country_code=o["country_code"], product=o["product"],
                            amount=amount_of(o["amount"])))
    return out


def seed(flags):
    lst = dict(flags)
    for c in FORCED:
        lst[c] = True
    for c in SAFE:
        lst.setdefault(c, False)
    return lst


def velocity(orders, window_s=60.0, max_orders=3, saved=None, order="time"):
    """orders: dicts with request_id, user_id, ts (datetime). Returns {request_id: (anchor_us, verdict)}."""
    w = int(round(window_s * 1e6))
    key = (lambda o: (o["_t"], o["request_id"])) if order == "time" else (lambda o: o["request_id"])
    by_user = {}
    for o in orders:
        o = dict(o, _t=to_us(o["ts"]))
        by_user.setdefault(o["user_id"], []).append(o)
    out, final = {}, {}
    for u, rows in by_user.items():
        rows.sort(key=key)
        state = (saved or {}).get(u)
        for o in rows:
            t = o["_t"]
            if state is None or t - state[0] >= w:
                state = (t, 1)
                v = "OK"
            elif state[1] < max_orders:
                state = (state[0], state[1] + 1)
                v = "OK"
            else:
                v = "HIGH_VELOCITY"
            out[o["request_id"]] = (state[0], v)
        final[u] = state
    return out, final


def to_us(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    delta = ts - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def screen(accepted, risk, window_s=60.0, max_orders=3, saved=None, max_amount=None):
    res = {}
    rest = []
    for o in accepted:
        if risk.get(o["country_code"]) is True:
            res[o["request_id"]] = "RISK_COUNTRY"
        elif max_amount is not None and o["amount"] > max_amount:
            res[o["request_id"]] = "SUSPICIOUS_AMOUNT"
        else:
            rest.append(o)
    v, _ = velocity(rest, window_s, max_orders, saved)
    for rid, (_, verdict) in v.items():
        res[rid] = verdict
    return res


ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?([+-][0-9]{2}:[0-9]{2}|Z)?$")


def parse_iso(text):
    if text is None:
        return None
    s = re.sub(r"([+-][0-9]{2}:[0-9]{2})Z$", r"\1", text)
    if not ISO.match(s):
        return None
    if s.endswith("Z"):
        s = s[:-1] + "+00:00"
    elif not re.search(r"[+-][0-9]{2}:[0-9]{2}$", s):
        s = s + "+00:00"
    m = re.match(r"^(.*?)(\.[0-9]+)?([+-][0-9]{2}:[0-9]{2})$", s)
    frac = (m.group(2) or ".0")[1:]
    frac = (frac + "000000")[:6]
    try:
        dt = datetime.fromisoformat(m.group(1) + "." + frac + m.group(3))
    except ValueError:
        return None
    return dt.astimezone(timezone.utc)


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def classify_record(value, published_at):
    """(problem, normalized dict or None) for one screened record."""
    obj = strict_object(value)
    if obj is None:
        return "not_json", None
    if obj.get("order_id") is None:
        return "no_order_id", None
    if "amount" in obj:
        a = obj["amount"]
        amt = amount_of(a) if (is_num(a) or isinstance(a, str)) else None
        if amt is None or not math.isfinite(amt):
            return "bad_amount", None
    else:
        amt = 0.0
    ts_raw = obj.get("timestamp")
    if ts_raw is None:
        ts = published_at
    elif isinstance(ts_raw, str) and parse_iso(ts_raw) is not None:
        ts = parse_iso(ts_raw)
    else:
        return "bad_timestamp", None
    row = dict(order_id=_text(obj["order_id"]),
               user_id=_text(obj.get("user_id")) or "" if obj.get("user_id") is not None else "",
               country_code=_text(obj.get("country_code")) if obj.get("country_code") is not None else "",
               product=_text(obj.get("product")) if obj.get("product") is not None else "",
               amount=amt,
               status=_text(obj.get("status")) if obj.get("status") is not None else "UNKNOWN",
               reason=_text(obj.get("reason")),
               timestamp=ts)
    return None, row
