"""Medallion layers computed literally from a list of record rows (dicts), for checks."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal


def _max(vals):
    vals = [v for v in vals if v is not None]
    return max(vals) if vals else None


def dec2(x):
    return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def current(record):
    top = defaultdict(int)
    for r in record:
        if r["code"] is not None:
            top[(r["student_number"], r["code"])] = max(top[(r["student_number"], r["code"])], r["entry_number"])
    return [r for r in record if r["code"] is not None and r["entry_number"] == top[(r["student_number"], r["code"])]]


def history(cur, lo=2022, hi=2026):
    rows = [r for r in cur if lo <= r["school_year"] <= hi]
    program = defaultdict(list)
    for r in cur:
        program[r["student_number"]].append(r["program"])
    out = []
    groups = {(r["student_number"], r["academic_level"], r["semester"], r["school_year"], r["term_code"])
              for r in rows if r["academic_level"] is not None}
    for sn, lvl, sem, sy, tc in groups:
        elems = sorted([r for r in rows if r["student_number"] == sn and r["term_code"] <= tc],
                       key=lambda r: (r["term_code"], r["subject_number"], r["code"] or "", r["equivalent_grade"],
                                      r["entry_number"]))
        arr = [dict(year_level=r["academic_level"], semester=r["semester"], school_year=r["school_year"],
                    subject_number=r["subject_number"], code=r["code"], descriptive=r["descriptive"],
                    equivalent_grade=dec2(r["equivalent_grade"]), units=r["units"], remarks=r["remarks"],
                    term_code=r["term_code"], entry_number=r["entry_number"]) for r in elems]
        out.append(dict(student_number=sn, program=_max(program[sn]), year_level=lvl, semester=sem,
                        school_year=sy, student_stats=arr))
    return out


def term_subjects(hist):
    out = []
    for h in hist:
        for e in h["student_stats"]:
            if e["year_level"] == h["year_level"] and e["semester"] == h["semester"]:
                out.append(dict(e, student_number=h["student_number"], program=h["program"]))
    return out


def honors(t):
    if t is not None and 1000 <= t <= 1250:
        return "President's lister"
    if t is not None and 1260 <= t <= 1750:
        return "Dean's lister"
    return "None"


def facts(subjects, record):
    top = defaultdict(int)
    for s in subjects:
        if s["code"] is not None:
            k = (s["student_number"], s["code"])
            top[k] = max(top[k], s["entry_number"])
    keep = [s for s in subjects if s["code"] is not None and s["entry_number"] == top[(s["student_number"], s["code"])]]
    sums = defaultdict(lambda: [0, None])
    for s in keep:
        k = (s["student_number"], s["term_code"])
        if s["units"] is not None:
            sums[k][1] = (sums[k][1] or 0) + s["units"]
            sums[k][0] += s["units"] * int(s["equivalent_grade"] * 100) * 100
    attrs = defaultdict(list)
    for r in record:
        attrs[(r["student_number"], r["term_code"])].append(r)
    out = []
    for k, (w, u) in sums.items():
        if k not in attrs:
            continue
        t = (2 * w + 10 * u) // (20 * u) if u else None
        rs = attrs[k]
        out.append(dict(student_number=k[0], term_code=k[1], general_weighted_average=None if t is None else t / 1000,
                        total_units=u, academic_honors=honors(t),
                        year_level=_max(r["academic_level"] for r in rs), program=_max(r["program"] for r in rs),
                        remarks=_max(r["remarks"] for r in rs), semester=_max(r["semester"] for r in rs),
                        school_year=_max(r["school_year"] for r in rs)))
    return out


def years(fs, record):
    per = defaultdict(list)
    for f in fs:
        per[(f["student_number"], f["year_level"])].append(f)
    first = {}
    for r in record:
        first[r["student_number"]] = min(first.get(r["student_number"], 9999), r["school_year"])
    out = []
    for (sn, lvl), group in per.items():
        if lvl is None:
            continue
        vals = [g["general_weighted_average"] for g in group if g["general_weighted_average"] is not None]
        p = dict(student_number=sn, year_level=lvl, general_weighted_average=sum(vals) / len(vals) if vals else None,
                 total_units=sum(g["total_units"] or 0 for g in group), program=_max(g["program"] for g in group),
                 school_year=_max(g["school_year"] for g in group))
        s1 = [g for g in group if g["semester"] == 1]
        s2 = [g for g in group if g["semester"] == 2]
        for a in s1:
            for b in (s2 or [None]):
                out.append(dict(p, academic_awards=a["academic_honors"] + " : " + (b["academic_honors"] if b else "On-going"),
                                school_year_status="Finished" if b else "On-going"))
    by_student = defaultdict(list)
    for o in out:
        by_student[o["student_number"]].append(o)
    for sn, rows in by_student.items():
        rows.sort(key=lambda r: r["school_year"])
        acc = []
        for r in rows:
            if r["general_weighted_average"] is not None:
                acc.append(r["general_weighted_average"])
            r["cumulative_average"] = sum(acc) / len(acc) if acc else None
            d = r["school_year"] - first[sn]
            r["academic_level"] = "Undergraduate" if 0 <= d <= 2 else ("Graduate" if d == 3 else None)
    return out
