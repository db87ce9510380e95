"""A plain-Python ingest written straight from the rules, to check the Spark ingest.

It decodes bodies with ``json.loads`` (strict) and walks pages with the
standard library's ``html.parser``; it is slow and only meant for test data.
"""

from __future__ import annotations

import json
import math
import re
from html.parser import HTMLParser


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.headers, self.rows = [], []
        self._th = None
        self._row = None
        self._cell = None
        self.program = None
        self._prog_tag, self._prog_depth, self._prog_buf = None, 0, None

    def handle_starttag(self, tag, attrs):
        if self._prog_tag is not None and tag == self._prog_tag:
            self._prog_depth += 1
        if self.program is None and self._prog_tag is None:
            cls = dict(attrs).get("class") or ""
            if "form-control" in cls.split():
                self._prog_tag, self._prog_depth, self._prog_buf = tag, 1, []
        if tag == "tr":
            self._row = []
            self.rows.append(self._row)
        elif tag == "td" and self._row is not None:
            self._cell = []
        elif tag == "th":
            self._th = []

    def handle_endtag(self, tag):
        if self._prog_tag is not None and tag == self._prog_tag:
            self._prog_depth -= 1
            if self._prog_depth == 0:
                self.program = "".join(self._prog_buf).strip()
                self._prog_tag = None
        if tag == "td" and self._cell is not None:
            self._row.append("".join(s.strip() for s in self._cell))
            self._cell = None
        elif tag == "th" and self._th is not None:
            self.headers.append("".join(self._th).strip())
            self._th = None
        elif tag == "tr":
            self._row = None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)
        if self._th is not None:
            self._th.append(data)
        if self._prog_tag is not None:
            self._prog_buf.append(data)


def decode(payload):
    """('failed' | 'no_list' | 'ok', html)."""
    if payload is None:
        return "failed", None
    try:
        obj = json.loads(payload)
    except ValueError:
        return "failed", None
    if not isinstance(obj, dict):
        return "failed", None
    html = obj.get("list")
    return ("ok", html) if isinstance(html, str) else ("no_list", None)


def parse(html):
    p = _Page()
    p.feed(html)
    p.close()
    return p


_INT = re.compile(r"^[+-]?[0-9]+$")
_DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
CELLS = ["ordinal", "code", "descriptive", "units", "section", "final_average", "equivalent_grade", "remarks"]


def ingest(payloads, calendar):
    """payloads: dicts of the grade_payloads columns; calendar: dicts of term_calendar.

    Returns (table_rows, programs, staged, rejects, errors).
    """
    cal = {c["term"]: c for c in calendar}
    table_rows, staged, rejects, errors = [], [], [], []
    program_cands = {}
    seen = set()
    graded = []
    for p in payloads:
        status, html = decode(p["payload"])
        if status == "failed":
            errors.append(p["payload_id"])
            continue
        if status != "ok":
            continue
        page = parse(html)
        for i, cells in enumerate(page.rows):
            table_rows.append((p["payload_id"], i, tuple(page.headers), tuple(cells)))
        c = cal.get(p["term"])
        if c is not None and page.program is not None:
            cand = (c["term_code"], p["payload_id"], page.program)
            cur = program_cands.get(p["request_id"])
            if cur is None or cand[:2] < cur[:2]:
                program_cands[p["request_id"]] = cand
        names = [h.strip().lower().replace(" ", "_") for h in page.headers]
        if len(names) != 8 or len(set(names)) != 8:
            continue
        for cells in page.rows:
            if len(cells) != 8 or not re.match(r"^[0-9]+\.$", cells[0]):
                continue
            named = dict(zip(names, cells))
            vals = tuple(named.get("#" if k == "ordinal" else k) for k in CELLS)
            key = (p["request_id"], p["student_number"], p["term"], vals)
            if key in seen:
                continue
            seen.add(key)
            if vals[5] == "":
                continue
            graded.append((p, vals))
    programs = {}
    for rid, (_, _, t) in program_cands.items():
        programs[rid] = "Bachelor" + t.split("Bachelor")[-1]

    def fin(s):
        if s is None or not _DEC.match(s):
            return None
        v = float(s)
        return v if math.isfinite(v) else None

    for p, vals in graded:
        o, code, desc, units, sec, fa, eg, rem = vals
        c = cal.get(p["term"])
        ok = units is not None and _INT.match(units) and fin(fa) is not None and fin(eg) is not None
        if c is None or not ok:
            rejects.append((p["request_id"], p["student_number"], p["term"], o, code, units, fa, eg,
                            "unknown_term" if c is None else "bad_cast"))
            continue
        staged.append((p["request_id"], p["student_number"], programs.get(p["request_id"]),
                       int(o[:-1]), code, desc, int(units), fin(fa), fin(eg), rem,
                       c["semester"], c["school_year"], c["term_code"], p["landed_at"]))
    return table_rows, programs, staged, rejects, errors
