"""Small input tables built in tests, in the raw tables' layouts."""

from __future__ import annotations

import datetime as dt

from comarca.sources.tables import CONTACT, CRIME, INCOME, SCHEMAS

T0 = dt.datetime(2020, 1, 1, 10, 0, 0)


def contact_rows(spark, rows, source_file="contact_202001_b000.csv"):
    """Rows of (session_id, dni, cp, funnel_q) or dicts with any contact column."""
    out = []
    for i, r in enumerate(rows, start=2):
        if isinstance(r, dict):
            base = {
                "source_file": source_file,
                "line_no": i,
                "session_id": "b'QUJD=='",
                "dni": None,
                "cp": None,
                "funnel_q": None,
                "answered_at": T0,
                "loaded_at": T0 + dt.timedelta(hours=1),
                "notes": None,
                "vacia": None,
            }
            base.update(r)
            out.append(tuple(base[f.name] for f in SCHEMAS[CONTACT].fields))
        else:
            session_id, dni, cp, funnel_q = r
            out.append(
                (source_file, i, session_id, dni, cp, funnel_q, T0, T0 + dt.timedelta(hours=1), None, None)
            )
    return spark.createDataFrame(out, SCHEMAS[CONTACT])


def income_rows(spark, rows):
    """Rows of (municipios, distritos, secciones, periodo, total) as raw text."""
    return spark.createDataFrame(rows, SCHEMAS[INCOME])


def report_lines(spark, text: str, source_file="report.csv", encoding="latin-1"):
    """One report file given as text, split into lines and stored as raw bytes."""
    lines = text.split("\n")
    rows = [(source_file, i, line.encode(encoding)) for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, SCHEMAS[CRIME])
