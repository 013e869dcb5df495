"""Row-by-row restatement of the shelf definitions, used to check the Spark jobs.

Deliberately naive: plain Python loops over each series, no windows.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow.parquet as pq


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def load_series(source_dir):
    rows = pq.read_table(f"{source_dir}/daily_stock.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["store_id"], r["sku"], r["date"]), r)
    series = defaultdict(list)
    for (s, k, d), r in seen.items():
        series[(s, k)].append(r)
    for v in series.values():
        v.sort(key=lambda r: r["date"])
    leads = {}
    for r in pq.read_table(f"{source_dir}/lead_times.parquet").to_pylist():
        leads.setdefault((r["store_id"], r["sku"]), r)
    return series, leads


def compute(source_dir):
    series, leads = load_series(source_dir)
    out = {}
    for key, rows in series.items():
        n = len(rows)
        sales = [r["total_sales_units"] if r["total_sales_units"] is not None else 0 for r in rows]
        oh = [r["on_hand_inventory_units"] for r in rows]
        repl = [r["replenishment_units"] for r in rows]
        flag = [r["replenishment_flag"] for r in rows]
        # phantom
        phantom, ravg = [], []
        for t in range(n):
            start = oh[t - 1] if t > 0 and oh[t - 1] is not None else (
                None if oh[t] is None else oh[t] + sales[t] - repl[t])
            phantom.append(None if start is None else start + repl[t] - sales[t] - (oh[t] or 0))
            ravg.append(sum(sales[: t + 1]) / (t + 1))
        pflag = [1 if p is not None and p != 0 and abs(p) > 5 * a else 0 for p, a in zip(phantom, ravg)]
        # clean
        on_hand = [None if v is None else max(v, 0) for v in oh]
        crepl = [repl[t] if flag[t] == 1 else 0 for t in range(n)]
        cph = [p or 0 for p in phantom]
        # estimate
        est = [0] * n
        for t in range(1, n):
            x = max(est[t - 1] + crepl[t] - sales[t] - cph[t], 0)
            est[t] = x if on_hand[t] is None else min(x, on_hand[t])
        # expected stock
        prior = [(est[t - 1] if t > 0 else 0) if flag[t] == 1 else 0 for t in range(n)]
        mexp, last = [], None
        for t in range(n):
            lo = max(0, t - 90)
            r = sum(prior[lo: t + 1]) / (sum(flag[lo: t + 1]) + 1)
            if flag[t] == 1 and r != 0:
                last = r
            mexp.append(last if last is not None else 0.0)
        vel = [sum(sales[max(0, t - 90): t + 1]) / (t + 1 - max(0, t - 90)) for t in range(n)]
        lt = leads.get(key)
        mlt = None
        if lt is not None:
            vals = [v for v in (lt["lead_time_in_dc"], lt["lead_time_in_transit"], lt["lead_time_on_order"]) if v is not None]
            mlt = min(vals) if vals else None
        safety = []
        for t in range(n):
            v = None if mlt is None else vel[t] * mlt
            s = None if v is None else (mexp[t] if mexp[t] < v else v)
            if flag[t] != 1:
                s = 0
            if s is None:
                s = 0
            safety.append(mexp[t] if s == 0 else s)
        pipe = [rows[t]["units_on_order"] + rows[t]["units_in_transit"] + rows[t]["units_in_dc"] for t in range(n)]
        low = [1 if est[t] <= safety[t] else 0 for t in range(n)]
        short = [1 if low[t] == 1 and pipe[t] != 0 and pipe[t] < safety[t] - est[t] else 0 for t in range(n)]
        g = 0
        if lt is not None:
            g = max(lt["lead_time_in_dc"] or 0, lt["lead_time_in_transit"] or 0, lt["lead_time_on_order"] or 0)
        lead = [g + 1 if low[t] == 1 and pipe[t] != 0 and pipe[t] >= safety[t] - est[t] else None for t in range(n)]
        lead_date, prev_lead, overdue = [], [], []
        for t in range(n):
            earlier = [(rows[u]["date"], lead[u]) for u in range(t) if lead[u] is not None]
            ld = max(d for d, _ in earlier) if earlier else None
            pl = max(x for _, x in earlier) if earlier else None
            lead_date.append(ld)
            prev_lead.append(pl)
            overdue.append(1 if lead[t] is None and pl is not None and pl - (rows[t]["date"] - ld).days <= 0 else 0)
        zero_rate = sum(1 for s in sales if s == 0) / n
        streak, k = [], 0
        for s in sales:
            k = k + 1 if s == 0 else 0
            streak.append(k)
        zflag = [1 if zero_rate ** s < 0.05 else 0 for s in streak]
        # forecast
        if n >= 10:
            ts = list(range(1, 11))
            tm, ym = sum(ts) / 10, sum(sales[:10]) / 10
            slope = sum((a - tm) * (b - ym) for a, b in zip(ts, sales[:10])) / sum((a - tm) ** 2 for a in ts)
            level0 = ym - slope * tm
        else:
            level0 = sales[0]
        f = [float(level0)]
        for t in range(1, n):
            f.append(0.8 * sales[t - 1] + 0.2 * f[t - 1])
        fc = [int(math.copysign(math.floor(abs(x) + 0.5), x)) for x in f]
        d = [fc[t] - sales[t] for t in range(n)]
        dev, off = [], []
        for t in range(n):
            lo = max(0, t - 3)
            af = sum(fc[lo: t + 1]) / (t + 1 - lo)
            as_ = sum(sales[lo: t + 1]) / (t + 1 - lo)
            dv = (af - as_) / (af + 1) if af + 1 != 0 else 0.0
            rising = t >= 3 and d[t] > d[t - 1] > d[t - 2] > d[t - 3]
            dev.append(dv)
            off.append(1 if rising and dv > 0.2 else 0)
        for t in range(n):
            out[(key[0], key[1], rows[t]["date"])] = dict(
                product_category=rows[t]["product_category"], sales=sales[t], phantom_units=phantom[t],
                phantom_flag=pflag[t], estimated_on_hand=est[t], min_expected_stock=mexp[t],
                daily_sales_units=vel[t], safety_stock=safety[t], pipeline_units=pipe[t], low_stock=low[t],
                short_pipeline=short[t], lead_time=lead[t], lead_date=lead_date[t], prev_lead_time=prev_lead[t],
                overdue=overdue[t], zero_sales_flag=zflag[t],
                oos_alert=1 if low[t] == 1 and (short[t] == 1 or overdue[t] == 1) else 0,
                forecast_raw=f[t], forecast=fc[t], deviation=dev[t], off_sales_flag=off[t])
    return out
