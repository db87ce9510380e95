"""Ingest: landed portal responses to typed staging rows, rejects and an error log.

A response body is JSON whose ``list`` field holds an HTML fragment with an
optional program box and one grade table.  Every step is a Spark expression:
``from_json`` decodes the body, regular expressions locate ``tr``/``th``/``td``
elements (``xpath`` needs well-formed XML, which portal pages are not), and
built-in string functions decode entities and strip white space.  Pages are
independent, so the whole ingest is one narrow pass over the payloads plus a
per-load de-duplication and a per-load program lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from transcripta.functions import text as X

DATA_ROW_WIDTH = 8

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# An element ends at its end tag or, where that is left out, at the next tag that can't stand inside it.
_TABLE_END = r"/t(?:able|head|body|foot)[\s/>]"
_TR = rf"(?is)<tr(?=[\s/>]){X.ATTRIBUTES}>([^<]*+(?:<(?!/?tr[\s/>]|{_TABLE_END})[^<]*+)*+)"
_TH = rf"(?is)<th(?=[\s/>]){X.ATTRIBUTES}>([^<]*+(?:<(?!/?t[dhr][\s/>]|{_TABLE_END})[^<]*+)*+)"
_TD = rf"(?is)<td(?=[\s/>]){X.ATTRIBUTES}>([^<]*+(?:<(?!/?t[dh][\s/>])[^<]*+)*+)"
# First element whose class attribute holds the token form-control: its name (1) and all that follows its tag (3).
_PROGRAM_BOX = (r"(?is)<([a-z][a-z0-9]*)\b[^>]*?\sclass\s*=\s*(?:([\"'])(?:[^\"']*\s)?form-control"
                r"(?:\s[^\"']*)?\2|form-control(?=[\s>]))[^>]*>(.*)")
# Elements that never have content.
_VOID = ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"]
_ORDINAL = r"^[0-9]+\.$"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Columns named by the page headers, in output order ('#' is the ordinal).
CELL_COLUMNS = ["ordinal", "code", "descriptive", "units", "section", "final_average",
                "equivalent_grade", "remarks"]
_HEADER_OF = {"ordinal": "#"}

PAYLOAD_KEYS = ["payload_id", "request_id", "student_number", "term", "landed_at"]


def _re(p: str) -> F.Column:
    return F.lit(p)


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Classify each body: ``status`` is 'failed' (NULL or not valid JSON),
    'no_list' (valid JSON without a string ``list``) or 'ok' with ``html`` set.

    A body is read as the first of two elements of an array.  If anything
    stands before or behind it, the array is broken or has more elements.

    Bodies are dealt by load before they are decoded: one compressed row group
    of pages is a single scan task, and later steps work per load anyway.
    """
    j = F.from_json(F.concat(F.lit("["), "payload", F.lit(",true]")), "array<variant>", _JSON_OPTIONS)
    d = payloads.repartition("request_id").select(*PAYLOAD_KEYS, "payload", j.alias("_j"))
    valid = F.coalesce(F.size("_j") == 2, F.lit(False))
    body = F.get("_j", F.lit(0))
    field = F.try_variant_get(body, "$.list", "variant")
    html = F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(body, "$.list", "string"))
    status = (F.when(~valid, "failed")
              .when(html.isNull(), "no_list")
              .otherwise("ok"))
    decoded = F.struct(status.alias("status"), F.when(valid, html).alias("html"),
                       F.when(F.col("payload").isNull(), "payload is NULL")
                       .when(~valid, "payload is not valid JSON").alias("error"))
    # Emitted through a generator: filters on the decoded fields then stay
    # after the exchange instead of being pushed below it, where they would
    # decode every body a second time in the scan task.
    return d.select(*PAYLOAD_KEYS, F.inline_outer(F.array(decoded)))


def html_of(decoded: DataFrame) -> DataFrame:
    """Decoded bodies with a ``list`` string (failed false) or that failed (failed true)."""
    d = decoded.filter(F.col("status") != "no_list")
    return d.select(*PAYLOAD_KEYS, "html", (F.col("status") == "failed").alias("failed"))


def errors_of(decoded: DataFrame) -> DataFrame:
    """Decoded bodies that failed, with a description of the failure."""
    d = decoded.filter(F.col("status") == "failed")
    return d.select("payload_id", "request_id", "student_number", "term", "error")


def payload_html(payloads: DataFrame) -> DataFrame:
    """One row per body with a ``list`` string (failed false) or that failed to decode."""
    return html_of(decode_payloads(payloads))


def payload_error_log(payloads: DataFrame) -> DataFrame:
    """Responses that could not be decoded, one row each, with a description."""
    return errors_of(decode_payloads(payloads))


def payload_table_rows(html_rows: DataFrame) -> DataFrame:
    """Each ``tr`` of a page with its index, the page's header texts and its cell texts.

    All markup work happens once per page, before the rows are exploded: the
    page's headers, the position of every named column among them, and the
    cells of every row.  Later steps only read attributes, so Catalyst cannot
    inline (and repeat) the regular expressions into each use.
    """
    ok = html_rows.filter(~F.col("failed")).select(*PAYLOAD_KEYS, X.decode_page(X.without_comments(F.col("html"))).alias("page"))
    headers = F.transform(F.regexp_extract_all(F.col("page"), _re(_TH), F.lit(1)),
                          lambda th: X.strip_ws(X.plain_text(th)))
    pages = ok.select(*PAYLOAD_KEYS, headers.alias("headers"), X.cells_of(F.col("page"), _TR, _TD).alias("_rows"))
    names = F.transform("headers", X.normalize_header)
    positions = F.transform(F.array(*[F.lit(_HEADER_OF.get(c, c)) for c in CELL_COLUMNS]),
                            lambda k: F.array_position(F.col("_names"), k).cast("int"))
    bound = (F.size("_names") == DATA_ROW_WIDTH) & (F.size(F.array_distinct("_names")) == DATA_ROW_WIDTH)
    pages = (pages.withColumn("_names", names)
             .select(*PAYLOAD_KEYS, "headers", "_rows", bound.alias("_bound"), positions.alias("_pos")))
    # Rows are emitted by a generator together with the page's header
    # binding, so later filters (row shape, header check) evaluate after it
    # and never push page parsing into a second, earlier evaluation.
    per_row = F.transform("_rows", lambda r, i: F.struct(
        i.cast("int").alias("row_index"), r.alias("cells"),
        F.col("_bound").alias("_bound"), F.col("_pos").alias("_pos")))
    return pages.select(*PAYLOAD_KEYS, "headers", F.inline_outer(per_row)).filter(
        F.col("row_index").isNotNull())


def payload_data_rows(table_rows: DataFrame) -> DataFrame:
    """Subject rows only: eight cells, the first an ordinal such as '3.'."""
    return table_rows.filter((F.size("cells") == DATA_ROW_WIDTH)
                             & F.element_at("cells", 1).rlike(_ORDINAL))


def payload_named_rows(data_rows: DataFrame) -> DataFrame:
    """Bind each cell to its own page's normalized header; pages whose eight
    headers are not distinct give no rows."""
    d = data_rows.filter(F.col("_bound"))
    out = []
    for i, c in enumerate(CELL_COLUMNS):
        pos = F.element_at("_pos", i + 1)
        out.append(F.when(pos > 0, F.element_at("cells", pos)).alias(c))
    return d.select(*PAYLOAD_KEYS, "row_index", *out)


def payload_row_dedupe(named_rows: DataFrame) -> DataFrame:
    """One row per load, student, term label and identical cell texts."""
    keys = ["request_id", "student_number", "term", *CELL_COLUMNS]
    return (named_rows.groupBy(*keys)
            .agg(F.max("landed_at").alias("landed_at"))
            .select("request_id", "student_number", "term", *CELL_COLUMNS, "landed_at"))


def payload_graded_rows(deduped: DataFrame) -> DataFrame:
    """Rows with a final average (any non-empty text, 'INC' included)."""
    return deduped.filter(F.col("final_average").isNull() | (F.col("final_average") != ""))


def payload_terms(payloads: DataFrame, calendar: DataFrame) -> DataFrame:
    """Semester, school year and term code of each payload from an exact label match."""
    cal = calendar.select("term", "semester", "school_year", "term_code")
    return (payloads.select("payload_id", "term").join(cal, "term", "left")
            .select("payload_id", "term", F.col("term_code").isNotNull().alias("matched"),
                    "semester", "school_year", "term_code"))


def payload_programs(html_rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each load's program from the program box of its oldest calendar-matched page."""
    cal = calendar.select("term", "term_code")
    cands = (html_rows.withColumn("html", X.without_comments(F.col("html")))
             .filter(~F.col("failed") & F.col("html").rlike(_PROGRAM_BOX))
             .join(cal, "term")
             .select("request_id", "student_number", "payload_id", "term_code",
                     F.lower(F.regexp_extract("html", _PROGRAM_BOX, 1)).alias("name"),
                     F.regexp_extract("html", _PROGRAM_BOX, 3).alias("rest")))
    inner = F.when(F.col("name").isin(_VOID), "").otherwise(X.inner_markup(F.col("rest"), F.col("name")))
    cands = (cands.withColumn("page", X.decode_page(inner))
             .withColumn("t", X.strip_ws(X.plain_text(F.col("page")))))
    first = (cands.groupBy("request_id")
             .agg(F.min_by(F.struct("student_number", "t"), F.struct("term_code", "payload_id")).alias("p")))
    program = F.concat(F.lit("Bachelor"), F.substring_index(F.col("p.t"), "Bachelor", -1))
    return first.select("request_id", F.col("p.student_number").alias("student_number"),
                        program.alias("program"))


def typed_rows(graded: DataFrame, calendar: DataFrame) -> DataFrame:
    """Graded rows with their calendar attributes and a reject ``reason`` (NULL to stage)."""
    cal = calendar.select("term", "semester", "school_year", "term_code")
    g = graded.join(cal, "term", "left")
    units_ok = F.col("units").rlike(_INTEGER) & F.col("units").try_cast("int").isNotNull()

    def dec_ok(c):
        v = F.col(c).try_cast("double")
        return F.col(c).rlike(_DECIMAL) & v.isNotNull() & v.between(-1.0e300, 1.0e300)

    cast_ok = units_ok & dec_ok("final_average") & dec_ok("equivalent_grade")
    reason = (F.when(F.col("term_code").isNull(), "unknown_term")
              .when(~F.coalesce(cast_ok, F.lit(False)), "bad_cast"))
    return g.withColumn("reason", reason)


def stage(t: DataFrame, html_rows: DataFrame, calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed rows into staging rows and rejects with a reason."""
    programs = payload_programs(html_rows, calendar).select("request_id", "program")
    staged = (t.filter(F.col("reason").isNull())
              .join(programs, "request_id", "left")
              .select("request_id", "student_number", "program",
                      F.replace(F.col("ordinal"), F.lit("."), F.lit("")).try_cast("int").alias("subject_number"),
                      "code", "descriptive",
                      F.col("units").try_cast("int").alias("units"),
                      F.col("final_average").try_cast("double").alias("final_average"),
                      F.col("equivalent_grade").try_cast("double").alias("equivalent_grade"),
                      "remarks", "semester", "school_year", "term_code", "landed_at"))
    rejects = (t.filter(F.col("reason").isNotNull())
               .select("request_id", "student_number", "term", "ordinal", "code", "units",
                       "final_average", "equivalent_grade", "reason"))
    return staged, rejects


def graded_of(html: DataFrame) -> DataFrame:
    """Graded subject rows of decoded pages covering whole loads."""
    rows = payload_named_rows(payload_data_rows(payload_table_rows(html)))
    return payload_graded_rows(payload_row_dedupe(rows))


def graded_rows(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(graded rows, decoded pages) for a set of payloads covering whole loads."""
    html = payload_html(payloads)
    return graded_of(html), html


def ingest(payloads: DataFrame, calendar: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(staging rows, rejects, error log) for payloads that hold whole loads."""
    graded, html = graded_rows(payloads)
    staged, rejects = stage(typed_rows(graded, calendar), html, calendar)
    return staged, rejects, payload_error_log(payloads)


def payload_load_quality(payloads: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per load: responses failed, without grades or with unknown terms; rows staged or rejected."""
    d = decode_payloads(payloads)
    terms = payload_terms(payloads, calendar).select("payload_id", "matched")
    per_payload = (d.join(terms, "payload_id")
                   .groupBy("request_id")
                   .agg(F.first("student_number").alias("student_number"),
                        F.count(F.lit(1)).alias("payloads"),
                        F.count(F.when(F.col("status") == "failed", 1)).alias("failed"),
                        F.count(F.when(F.col("status") == "no_list", 1)).alias("without_list"),
                        F.count(F.when(~F.col("matched"), 1)).alias("unknown_terms")))
    rows = (typed_rows(graded_of(html_of(d)), calendar).groupBy("request_id")
            .agg(F.count_if(F.col("reason").isNull()).alias("staged_rows"),
                 F.count_if(F.col("reason").isNotNull()).alias("rejected_rows")))
    return (per_payload.join(rows, "request_id", "left")
            .select("request_id", "student_number", "payloads", "failed", "without_list", "unknown_terms",
                    F.coalesce(F.col("staged_rows"), F.lit(0)).cast("long").alias("staged_rows"),
                    F.coalesce(F.col("rejected_rows"), F.lit(0)).cast("long").alias("rejected_rows")))
