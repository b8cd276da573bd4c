"""Plain-Python versions of the parsing, loading and payout rules, used as test oracles.

They work row by row on small inputs and share no code with the Spark jobs.
"""

from __future__ import annotations

import ast
import datetime as dt
import io
import json
import re
import tokenize
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

_TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
_SKIP = {tokenize.NEWLINE, tokenize.NL, tokenize.ENDMARKER, tokenize.INDENT, tokenize.DEDENT,
         tokenize.COMMENT}


def read_object(text):
    """The payload as a dict, or None when it is not a JSON object (single quotes allowed)."""
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_float=Decimal)
    except ValueError:
        try:
            toks = list(tokenize.generate_tokens(io.StringIO(text).readline))
        except (tokenize.TokenError, SyntaxError, IndentationError):
            return None
        out = []
        for t in toks:
            if t.type in _SKIP:
                continue
            if t.type == tokenize.STRING:
                try:
                    v = ast.literal_eval(t.string)
                except (ValueError, SyntaxError):
                    return None
                if not isinstance(v, str):
                    return None
                out.append(json.dumps(v, ensure_ascii=False))
            elif t.type == tokenize.NAME:
                if t.string not in ("null", "true", "false"):
                    return None
                out.append(t.string)
            elif t.type in (tokenize.ERRORTOKEN,):
                return None
            else:
                out.append(t.string)
        try:
            obj = json.loads("".join(out), parse_float=Decimal)
        except ValueError:
            return None
    return obj if isinstance(obj, dict) else None


def _str(v):
    return v if isinstance(v, str) else None


def _ts(v):
    if not isinstance(v, str) or not _TS.match(v):
        return None
    return dt.datetime.fromisoformat(v)


def _num(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, Decimal)):
        return Decimal(v)
    if isinstance(v, str):
        try:
            return Decimal(v.strip())
        except ArithmeticError:
            return None
    return None


def _rate(v):
    d = _num(v)
    return None if d is None else int(d.quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def _money(v):
    d = _num(v)
    if d is None:
        return None
    q = d.quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 14 else None


DELIVERY_REQUIRED = ("order_id", "order_ts", "delivery_id", "courier_id", "delivery_ts",
                     "rate", "sum", "tip_sum")


def parse_courier(text):
    """(status, courier_id, courier_name)."""
    o = read_object(text)
    if o is None:
        return "corrupt", None, None
    cid, name = _str(o.get("_id")), _str(o.get("name"))
    if o.get("_id") is None or o.get("name") is None:
        return "missing", cid, name
    if cid is None or name is None:
        return "invalid", cid, name
    return "ok", cid, name


def parse_delivery(text):
    """(status, fields dict of the eight typed fact fields)."""
    o = read_object(text)
    if o is None:
        return "corrupt", {k: None for k in DELIVERY_REQUIRED}
    f = {"order_id": _str(o.get("order_id")), "order_ts": _ts(o.get("order_ts")),
         "delivery_id": _str(o.get("delivery_id")), "courier_id": _str(o.get("courier_id")),
         "delivery_ts": _ts(o.get("delivery_ts")), "rate": _rate(o.get("rate")),
         "sum": _money(o.get("sum")), "tip_sum": _money(o.get("tip_sum"))}
    if any(o.get(k) is None for k in DELIVERY_REQUIRED):
        return "missing", f
    if any(f[k] is None for k in DELIVERY_REQUIRED) or f["rate"] <= 0:
        return "invalid", f
    return "ok", f


def load_couriers(rows):
    """rows: (id, object_value, update_ts) -> {courier_id: (id, name, active_from)}."""
    dim = {}
    for rid, text, ts in sorted(rows):
        status, cid, name = parse_courier(text)
        if status == "ok" and cid not in dim:
            dim[cid] = (rid, name, ts)
    return dim


def load_facts(delivery_rows, dim):
    """-> (facts {delivery_id: dict with 'id'}, blocker id or None)."""
    blocker = None
    for rid, text, _ in sorted(delivery_rows):
        o = read_object(text)
        if o is None:
            continue
        cid = _str(o.get("courier_id"))
        if cid is not None and cid not in dim:
            blocker = rid
            break
    facts = {}
    for rid, text, _ in sorted(delivery_rows):
        if blocker is not None and rid >= blocker:
            break
        status, f = parse_delivery(text)
        if status != "ok":
            continue
        key = f["delivery_id"]
        first = facts[key]["id"] if key in facts else rid
        facts[key] = dict(f, id=first)
    return facts, blocker


TIERS = ((Decimal("0.05"), Decimal(100)), (Decimal("0.07"), Decimal(150)),
         (Decimal("0.08"), Decimal(175)), (Decimal("0.10"), Decimal(200)))


def _tier(s, n):
    if s < 4 * n:
        return 0
    if 2 * s < 9 * n:
        return 1
    if 10 * s < 49 * n:
        return 2
    return 3


def _rate_avg(s, n):
    return Decimal((20 * s + n) // (2 * n)) / Decimal(10)


def _q5(d):
    return None if d is None else d.quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)


def ledger_monthly(facts, dim):
    groups = {}
    for f in facts.values():
        k = (f["courier_id"], f["order_ts"].year, f["order_ts"].month)
        groups.setdefault(k, []).append(f)
    out = {}
    for k, fs in groups.items():
        n = len(fs)
        s = sum(f["rate"] for f in fs)
        total = sum(f["sum"] for f in fs)
        tips = sum(f["tip_sum"] for f in fs)
        share, minimum = TIERS[_tier(s, n)]
        pay = sum(max(f["sum"] * share, minimum) for f in fs)
        out[k] = {"courier_name": dim[k[0]][1], "orders_count": n, "orders_total_sum": _q5(total),
                  "rate_avg": _rate_avg(s, n), "order_processing_fee": _q5(total * Decimal("0.25")),
                  "courier_order_sum": _q5(pay), "courier_tips_sum": _q5(tips),
                  "courier_reward_sum": _q5(pay + tips * Decimal("0.95"))}
    return out


def ledger_lifetime(facts, dim):
    per = {}
    for f in facts.values():
        per.setdefault(f["courier_id"], []).append(f)
    out = {}
    for cid, fs in per.items():
        n = len(fs)
        s = sum(f["rate"] for f in fs)
        total = sum(f["sum"] for f in fs)
        tips = sum(f["tip_sum"] for f in fs)
        if 10 * s == 49 * n:
            p = None
        else:
            p = total * TIERS[_tier(s, n)][0]
            p = Decimal(100) if p < 100 else p
        row = {"courier_name": dim[cid][1], "orders_count": n, "orders_total_sum": _q5(total),
               "rate_avg": _rate_avg(s, n), "order_processing_fee": _q5(total * Decimal("0.25")),
               "courier_order_sum": _q5(p), "courier_tips_sum": _q5(tips),
               "courier_reward_sum": None if p is None else _q5((p + tips) * Decimal("0.95"))}
        for y, m in {(f["order_ts"].year, f["order_ts"].month) for f in fs}:
            out[(cid, y, m)] = row
    return out


def settlement(versions, orders, lines, time_points, as_of):
    """versions (id, name, active_to); orders (id, version, ts_id, status);
    lines (order_id, total, bonus_payment, bonus_grant); time_points {id: date}."""
    active = {v[0]: v[1] for v in versions if v[2] > as_of}
    by_order = {}
    for ln in lines:
        by_order.setdefault(ln[0], []).append(ln)
    out = {}
    for oid, ver, ts_id, status in orders:
        if status != "CLOSED" or ver not in active or oid not in by_order:
            continue
        k = (ver, active[ver], time_points[ts_id])
        g = out.setdefault(k, {"orders": 0, "total": Decimal(0), "bp": None, "bg": None,
                               "fee": Decimal(0), "reward": None})
        g["orders"] += 1
        for _, total, bp, bg in by_order[oid]:
            g["total"] += total
            g["fee"] += total * Decimal("0.25")
            if bp is not None:
                g["bp"] = (g["bp"] or 0) + bp
                g["reward"] = (g["reward"] or 0) + total - total * Decimal("0.25") - bp
            if bg is not None:
                g["bg"] = (g["bg"] or 0) + bg
    return out
