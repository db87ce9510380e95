"""Literal load-by-load replays of the versioned record and the delta variant.

Written straight from the rules with plain Python lists, one load at a time,
for checking the Spark jobs on small tables.
"""

from __future__ import annotations

import math
from collections import defaultdict


def with_levels(rows):
    """rows: dicts of grade_rows; adds first_year and academic_level per load."""
    first = {}
    for r in rows:
        k = (r["request_id"], r["student_number"])
        first[k] = min(first.get(k, r["school_year"]), r["school_year"])
    out = []
    for r in rows:
        fy = first[(r["request_id"], r["student_number"])]
        lvl = r["school_year"] - fy + 1
        out.append(dict(r, first_year=fy, academic_level=lvl if 1 <= lvl <= 4 else None))
    return out


def loads_in_order(rows):
    by_load = defaultdict(list)
    for r in rows:
        by_load[(r["landed_at"], r["request_id"])].append(r)
    return [by_load[k] for k in sorted(by_load)]


RECORD = ["student_number", "program", "academic_level", "subject_number", "code", "descriptive", "units",
          "final_average", "equivalent_grade", "remarks", "semester", "school_year", "term_code"]


def smallest_first(r):
    """Column by column: null before any value, NaN after all, text by its bytes."""
    def one(v):
        if v is None:
            return (0,)
        if isinstance(v, float) and math.isnan(v):
            return (2,)
        return (1, v.encode() if isinstance(v, str) else v)
    return [one(r.get(c)) for c in RECORD]


def bronze(rows, by_term=False, tracked=()):
    """The versioned record after every load, rows tagged with is_correction."""
    tracked = ["equivalent_grade", *tracked]
    stored = []
    for load in loads_in_order(with_levels(rows)):
        load = [r for r in load if r["subject_number"] is not None and r["equivalent_grade"] is not None]
        load.sort(key=smallest_first)

        def gk(r):
            return (r["student_number"], r["code"], r["term_code"]) if by_term else (r["student_number"], r["code"])
        top = {}
        for s in stored:
            if s["code"] is None:
                continue
            top[gk(s)] = max(top.get(gk(s), 0), s["entry_number"])
        latest = defaultdict(list)
        for s in stored:
            if s["code"] is not None and s["entry_number"] == top[gk(s)]:
                latest[gk(s)].append(s)
        cands = []
        for r in load:
            ls = latest.get(gk(r), []) if r["code"] is not None else []
            if not ls:
                cands.append((r, 1, False))
                continue
            m = top[gk(r)]
            for l in ls:
                if any(l[c] != r[c] for c in tracked):
                    cands.append((r, m + 1, True))
                else:
                    cands.append((r, l["entry_number"], False))
        changed = {(r["student_number"], r["code"], r["term_code"]) for r, _, c in cands if c}
        keys = {(s["student_number"], s["term_code"], s["subject_number"], s["equivalent_grade"], s["entry_number"])
                for s in stored}
        for r, e, c in cands:
            if not c and (r["student_number"], r["code"], r["term_code"]) in changed:
                continue
            k = (r["student_number"], r["term_code"], r["subject_number"], r["equivalent_grade"], e)
            if k in keys:
                continue
            keys.add(k)
            stored.append(dict(r, entry_number=e, is_correction=c))
    return stored


def _avg_thousandths(rows, value):
    s, u = 0, None
    for r in rows:
        if r["units"] is not None:
            u = (u or 0) + r["units"]
        v = r[value]
        if r["units"] is not None and v is not None and not math.isnan(v):
            s += r["units"] * round(v * 10000)
    if not u:
        return None, u
    return (2 * s + 10 * u) // (20 * u), u


def honors(t):
    if t is not None and 1000 <= t <= 1250:
        return "President's lister"
    if t is not None and 1260 <= t <= 1750:
        return "Dean's lister"
    return "None"


def _max(vals):
    vals = [v for v in vals if v is not None]
    return max(vals) if vals else None


def history_build(metrics, lo=2024, hi=2025):
    """The yearly history of the delta variant from a list of metric dicts (one student or many)."""
    out = []
    by_student = defaultdict(list)
    for m in metrics:
        by_student[m["student_number"]].append(m)
    for sn, ms in by_student.items():
        first = min(m["school_year"] for m in ms)
        kept = sorted([m for m in ms if lo <= m["school_year"] <= hi], key=lambda m: m["term_code"])
        arr, groups = [], defaultdict(list)
        for m in kept:
            g = m["general_weighted_average"]
            arr = arr + [(m["year_level"], m["semester"], f"{m['school_year']} - {m['school_year'] + 1}",
                          None if g is None else (int(round(g * 1000)) + 5) // 10 / 100,
                          m["total_units"], m["academic_honors"], m["remarks"])]
            groups[(m["year_level"], m["program"], m["school_year"])].append((m, list(arr)))
        rows = []
        for (lvl, prog, sy), items in groups.items():
            vals = [m["general_weighted_average"] for m, _ in items if m["general_weighted_average"] is not None]
            rows.append(dict(student_number=sn, program=prog, year_level=lvl, school_year=sy,
                             general_weighted_average=sum(vals) / len(vals) if vals else None,
                             student_stats=max((a for _, a in items), key=len)))
        rows.sort(key=lambda r: r["school_year"])
        acc = []
        for r in rows:
            if r["general_weighted_average"] is not None:
                acc.append(r["general_weighted_average"])
            r["cumulative_average"] = sum(acc) / len(acc) if acc else None
            r["semester_status"] = "On-going" if len(r["student_stats"]) % 2 == 1 else "Finished"
            r["academic_level"] = "Graduate" if r["school_year"] == first + 4 else "Undergraduate"
            out.append(r)
    return out


def inverted(rows):
    """(detail, metrics, history) of the delta variant after every load."""
    detail, dkeys = [], set()
    metrics, mkeys = [], set()
    history, hkeys = [], set()
    for load in loads_in_order(with_levels(rows)):
        def best_first(r):
            eg, fa = r["equivalent_grade"], r["final_average"]
            fa_missing = fa is None or math.isnan(fa)
            return (r["term_code"], r["subject_number"] or 0, eg is None, eg or 0, fa_missing,
                    0 if fa_missing else fa, r["code"] or "", r["descriptive"] or "")
        for r in sorted(load, key=best_first):
            if r["subject_number"] is None:
                continue
            k = (r["student_number"], r["term_code"], r["subject_number"])
            if k not in dkeys:
                dkeys.add(k)
                detail.append(r)
        students = {r["student_number"] for r in load}
        terms = defaultdict(list)
        for d in detail:
            if d["student_number"] in students:
                terms[(d["student_number"], d["term_code"])].append(d)
        for (sn, tc), ds in terms.items():
            if (sn, tc) in mkeys:
                continue
            mkeys.add((sn, tc))
            t, u = _avg_thousandths(ds, "final_average")
            metrics.append(dict(student_number=sn, term_code=tc, program=_max(d["program"] for d in ds),
                                year_level=_max(d["academic_level"] for d in ds),
                                general_weighted_average=None if t is None else t / 1000,
                                total_units=u, academic_honors=honors(t),
                                remarks=_max(d["remarks"] for d in ds), semester=_max(d["semester"] for d in ds),
                                school_year=_max(d["school_year"] for d in ds)))
        built = history_build([m for m in metrics if m["student_number"] in students])
        for h in built:
            k = (h["student_number"], h["school_year"])
            if k not in hkeys:
                hkeys.add(k)
                history.append(h)
    return detail, metrics, history
