"""The Spark ingest equals a plain-Python ingest built on json and html.parser."""

from collections import Counter
from datetime import datetime

import duckdb
import pytest

import brute_ingest
import compare
from transcripta.operators import ingest as I
from transcripta.sources import read_table


@pytest.fixture(scope="module")
def expected(data_dir):
    rel = duckdb.sql(f"select * from '{data_dir}/grade_payloads.parquet'")
    pays = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    rel = duckdb.sql(f"select * from '{data_dir}/term_calendar.parquet'")
    cal = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    return brute_ingest.ingest(pays, cal)


def _same(a, b):
    ca, cb = Counter(a), Counter(b)
    assert ca == cb, (list((cb - ca))[:3], list((ca - cb))[:3])


def test_table_rows(spark, data_dir, expected):
    html = I.payload_html(read_table(spark, data_dir, "grade_payloads"))
    got = [(r.payload_id, r.row_index, tuple(r.headers), tuple(r.cells))
           for r in I.payload_table_rows(html).collect()]
    _same(got, expected[0])


def test_programs(spark, data_dir, expected):
    p = read_table(spark, data_dir, "grade_payloads")
    got = I.payload_programs(I.payload_html(p), read_table(spark, data_dir, "term_calendar")).collect()
    _same([(r.request_id, r.program) for r in got], list(expected[1].items()))


def test_staged_rejected_and_errors(spark, data_dir, expected):
    p = read_table(spark, data_dir, "grade_payloads")
    staged, rejects, errors = I.ingest(p, read_table(spark, data_dir, "term_calendar"))
    cols = ["request_id", "student_number", "program", "subject_number", "code", "descriptive", "units",
            "final_average", "equivalent_grade", "remarks", "semester", "school_year", "term_code", "landed_at"]
    _same([tuple(compare.norm(r[c]) for c in cols) for r in staged.collect()],
          [tuple(compare.norm(x) for x in t) for t in expected[2]])
    _same([tuple(r) for r in rejects.collect()], expected[3])
    _same([r.payload_id for r in errors.collect()], expected[4])


def test_every_graded_row_is_staged_or_rejected(spark, data_dir):
    p = read_table(spark, data_dir, "grade_payloads")
    graded, _ = I.graded_rows(p)
    staged, rejects, _ = I.ingest(p, read_table(spark, data_dir, "term_calendar"))
    assert graded.count() == staged.count() + rejects.count()


def test_load_quality_counts(spark, data_dir, expected):
    rel = duckdb.sql(f"select * from '{data_dir}/grade_payloads.parquet'")
    pays = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    rel = duckdb.sql(f"select term from '{data_dir}/term_calendar.parquet'")
    terms = {r[0] for r in rel.fetchall()}
    exp = {}
    for p in pays:
        status, _ = brute_ingest.decode(p["payload"])
        e = exp.setdefault(p["request_id"], [p["student_number"], 0, 0, 0, 0, 0, 0])
        e[1] += 1
        e[2] += status == "failed"
        e[3] += status == "no_list"
        e[4] += p["term"] not in terms
    for r in expected[2]:
        exp[r[0]][5] += 1
    for r in expected[3]:
        exp[r[0]][6] += 1
    got = I.payload_load_quality(read_table(spark, data_dir, "grade_payloads"),
                                 read_table(spark, data_dir, "term_calendar")).collect()
    _same([(r.request_id, r.student_number, r.payloads, r.failed, r.without_list, r.unknown_terms,
            r.staged_rows, r.rejected_rows) for r in got],
          [(k, *v) for k, v in exp.items()])


def test_bodies_are_whole_json_with_a_string_list(spark):
    # Response bodies made up for the test.
    cases = {
        '{"list":"x"}\n': "ok", '{"list":"x"}': "ok", "[1]": "no_list", "{'list':'x'}": "failed", '{"list":"x"}}': "failed",
        '{"list":"x"} {"a":1}': "failed", '{"list":5}': "no_list", '{"list":{"a":1}}': "no_list", '{"list":null}': "no_list",
        '{"list":"x"': "failed", "": "failed", "<html>": "failed", '{"list":"x"},"z":1': "failed", '1,"body":{"list":"x"}': "failed",
        "1,2": "failed", '{"list":"x"},{"list":"y"}': "failed",
    }
    from transcripta.operators.ingest import decode_payloads

    rows = spark.createDataFrame([(i, i, 1, "t", body) for i, body in enumerate(cases)],
                                 "payload_id long, request_id long, student_number long, term string, payload string")
    got = decode_payloads(rows.selectExpr("*", "TIMESTAMP_NTZ '2025-01-01' AS landed_at")).collect()
    assert {r.payload_id: r.status for r in got} == dict(enumerate(cases.values()))


def _pages(spark, pages):
    rows = spark.createDataFrame([(i, i, 1, "t", html, False) for i, html in enumerate(pages)],
                                 "payload_id long, request_id long, student_number long, term string, html string, "
                                 "failed boolean")
    return rows.selectExpr("*", "TIMESTAMP_NTZ '2025-01-01' AS landed_at")


def test_character_references(spark):
    # Cells made up for the test.
    cells = {
        "Espa&ntilde;ol &#241; caf&#xe9;": "Espa\u00f1ol \u00f1 caf\u00e9", "&amp;lt;": "&lt;", "&lt;b&gt;x&#60;/b&#x3E;": "<b>x</b>",
        "&nbsp;A&#160;": "A", "Writing <b>I</b>": "WritingI", "&apos;&quot;&#38;": "'\"&", "R&D; a & b": "R&D; a & b",
        "&#99999999;": "\ufffd", "": "",
    }
    html = "<table><tr><th>&Eacute;t&eacute;&nbsp;</th></tr><tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr></table>"
    rows = I.payload_table_rows(_pages(spark, [html])).collect()
    assert [r.cells for r in sorted(rows, key=lambda r: r.row_index)] == [[], list(cells.values())]
    assert rows[0].headers == ["\u00c9t\u00e9"]


def test_rows_of_irregular_pages(spark):
    # Pages made up for the test: end tags left out, rows in comments, signs of markup in attributes and texts.
    pages = {
        "<table><tr><th>A<th>B<tr><td>1<td>2<tr><td>3</td><td>4</table><p>x</p>": (["A", "B"], [[], ["1", "2"], ["3", "4"]]),
        "<table><!-- <tr><td>no</td></tr> --><tr><td>1</td></tr></table>": ([], [["1"]]),
        """<table><tr><td title="a>b">q</td><td title='</td>'>r</td></tr></table>""": ([], [["q", "r"]]),
        "<table><tbody><tr><td>1 < 2 <b>or</b></td><track></tr></tbody></table>": ([], [["1 < 2or"]]),
        "<table><TR\n><TD\tid=x>5\"</TD></TR></table>": ([], [['5"']]),
    }
    got = {}
    for r in sorted(I.payload_table_rows(_pages(spark, pages)).collect(), key=lambda r: r.row_index):
        got.setdefault(r.payload_id, (r.headers, []))[1].append(r.cells)
    assert got == dict(enumerate(pages.values()))


def test_program_is_the_whole_text_of_the_first_box(spark):
    # Pages made up for the test.
    pages = {
        '<div class="form-control">BSCS - <div>Bachelor of</div> Science</div><div>x</div>': "Bachelor of Science",
        '<input class="form-control"><p class="form-control">Bachelor of Arts</p>': "Bachelor",
        '<p class="big form-control">Dipl&ocirc;me</p>': "BachelorDipl\u00f4me",
        '<P class="form-control"><pre>Bachelor A</pre></P> B': "Bachelor A",
        '<p class="form-controls">Bachelor</p>': None, "<div class=form-control>Bachelor B</div>": "Bachelor B",
        "<div class=form-controls>Bachelor</div>": None,
        '<!-- <p class="form-control">Bachelor X</p> --><p class="form-control">Bachelor Y</p>': "Bachelor Y",
    }
    calendar = spark.createDataFrame([("t", 1)], "term string, term_code int")
    got = {r.request_id: r.program for r in I.payload_programs(_pages(spark, pages), calendar).collect()}
    assert got == {i: p for i, p in enumerate(pages.values()) if p is not None}
