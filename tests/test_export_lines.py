"""Export-line decoding against a plain-Python reading of the same bytes."""

import csv
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from callframe.plans import exports
from callframe.schema import EXPORT_FIELDS
from tests.conftest import tables


def python_reading(folder):
    """Brute force: decode each file with the csv module, line by line."""
    rows = pq.read_table(f"{folder}/export_lines.parquet").to_pylist()
    files = defaultdict(list)
    for r in rows:
        files[r["file_name"]].append(r)
    records, quarantine, audit = [], [], {}
    for name, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        try:
            for r in lines:
                r["raw"].decode("utf-8")
            readable = True
        except UnicodeDecodeError:
            readable = False
        n_rec = n_skip = n_valid = 0
        for r in lines:
            raw = r["raw"]
            if not readable:
                if raw:
                    quarantine.append((name, r["line_no"], "INVALID_UTF8", None, raw))
                continue
            text = raw.decode("utf-8")
            if r["line_no"] == 1 and text.startswith("\ufeff"):
                text = text[1:]
            if text == "":
                continue
            fields = next(csv.reader([text], delimiter=";", quotechar='"'))
            if len(fields) > 13:
                n_skip += 1
                quarantine.append((name, r["line_no"], "TOO_MANY_FIELDS", len(fields), raw))
                continue
            fields = fields + [None] * (13 - len(fields))
            records.append((name, r["line_no"], *fields))
            n_rec += 1
            start = fields[0]
            if start is not None and start not in {
                "", " ", "NULL", "null", "NA", "N/A", "n/a", "NaN", "nan", "-NaN", "-nan", "None",
                "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
            }:
                n_valid += 1
        audit[name] = (readable, len(lines), n_rec, n_skip, n_valid)
    return records, quarantine, audit


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def table_set(request):
    folder = tables(request.param)
    return folder, python_reading(folder)


def test_records_match_python_reading(spark, table_set):
    folder, (records, _, _) = table_set
    got = exports.read_cdr_exports(spark, folder)
    assert got.columns == ["file_name", "line_no", *EXPORT_FIELDS]
    assert sorted(tuple(r) for r in got.collect()) == sorted(records)


def test_quarantine_matches_python_reading(spark, table_set):
    folder, (_, quarantine, _) = table_set
    got = exports.bad_line_quarantine(spark, folder)
    assert got.columns == ["file_name", "line_no", "reason", "n_fields", "raw"]
    rows = sorted((r.file_name, r.line_no, r.reason, r.n_fields, bytes(r.raw)) for r in got.collect())
    assert rows == sorted(quarantine)


def test_file_audit_matches_python_reading(spark, table_set):
    folder, (records, _, audit) = table_set
    got = {r.file_name: tuple(r)[1:] for r in exports.file_audit(spark, folder).collect()}
    assert got == audit
    for readable, lines, recs, skipped, valid in got.values():
        assert valid <= recs <= lines


def test_every_line_accounted_for_once(spark):
    folder = tables("odd")
    records, quarantine, audit = python_reading(folder)
    total_lines = sum(a[1] for a in audit.values())
    n_records = exports.read_cdr_exports(spark, folder).count()
    n_quarantined = exports.bad_line_quarantine(spark, folder).count()
    raw = pq.read_table(f"{folder}/export_lines.parquet").to_pylist()
    empties = sum(1 for r in raw if r["raw"] in (b"", b"\xef\xbb\xbf"))
    assert n_records + n_quarantined + empties == total_lines
