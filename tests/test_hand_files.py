"""A folder of small hand-written export files read end to end.

All values are made up for the test: two readable hourly files with every kind of dirty
line, and a third file that is not valid UTF-8.
"""

import os

import pytest
from pyspark.sql import functions as F

from callframe.operators import cleaning, kpis, quality
from callframe.sources import export_lines as lines_src

FILE_08 = "\n".join(
    [
        "2025-07-29 08:00:00.000;1;100;;2025-07-29 08:00:17.000;2025-07-29 08:01:27.000;;2025-07-29 08:01:17.000;2025-07-29 08:00:02.000;0110000001;A;SALE;FLOW",
        '2025-07-29 08:05:00.000;2;100;;2025-07-29 08:05:32.000;2025-07-29 08:06:32.000;;2025-07-29 08:06:32.000;2025-07-29 08:05:02.000;0110000002;A;SALE;" FLOW "',
        '2025-07-29 08:10:00.000;1;101;;NULL;null;;2025-07-29 08:10:40.000;2025-07-29 08:10:02.000;0110000003;"N;1";NO_ANSWER;FLOW',
        "2025-07-29 08:15:00.000;1;102;;2025-07-29 08:15:01.000;2025-07-29 08:15:31.000;;2025-07-29 08:15:41.000;2025-07-29 08:15:02.000;0110000004;A;SALE;BILLING",
        "2025-07-29 08:20:00.000;1;101",
        "NULL;1;103;;;;;;;0110000005;N;NO_ANSWER;FLOW",
        "2025-07-29 08:30:00.000;1;105;;;;;;;0110000006;N;NO_ANSWER;FLOW;",
        ";;;;;;;;;;;;",
    ]
) + "\n"
FILE_09 = "\n".join(
    [
        '2025-07-29 09:00:00.000;1;NULL;;2025-07-29 09:00:17.250;2025-07-29 09:01:00.000;;2025-07-29 09:00:50.000;2025-07-29 09:00:02.000;0110000007;A;NA;"  "',
        "not-a-date;x;104;;;;;;;0110000008;N;NO_ANSWER;BILLING",
    ]
) + "\n"


def none_last(row):
    return tuple((x is None, x if x is not None else "") for x in row)


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    (folder / "08.csv").write_bytes(b"\xef\xbb\xbf" + FILE_08.encode())
    (folder / "dialer001").mkdir()
    (folder / "dialer001" / "09.csv").write_bytes(FILE_09.encode())
    (folder / "10.csv").write_bytes(b"2025-07-29 10:00:00.000;1;1\xe7\xe3\n")
    (folder / "notes.txt").write_bytes(b"ignored")
    return lines_src.read_export_files(spark, str(folder)).cache()


@pytest.fixture(scope="module")
def calls(lines):
    return cleaning.treat_calls(lines_src.read_cdr_exports(lines)).cache()


def test_file_audit(lines):
    audit = {os.path.basename(r.file_name): r for r in lines_src.file_audit(lines).collect()}
    assert sorted(audit) == ["08.csv", "09.csv", "10.csv"]
    assert (audit["08.csv"].valid_rows, audit["08.csv"].records, audit["08.csv"].skipped_lines) == (5, 7, 1)
    assert audit["09.csv"].valid_rows == 2
    assert not audit["10.csv"].readable and audit["10.csv"].records == 0


def test_treated_rows(calls):
    fields = (
        "chave_unica", "hora", "ring_time_sec", "talk_time_sec", "call_duration_sec", "wrap_time_sec",
        "atendida", "sla_15s", "sla_30s", "ResourceGroupDesc", "Disposition_Desc",
    )
    got = sorted((tuple(r[f] for f in fields) for r in calls.collect()), key=none_last)
    expected = sorted(
        [
            ("100_1", 8, 15.0, 70.0, 77.0, 10.0, 1, 1, 1, "FLOW", "SALE"),
            ("100_2", 8, 30.0, 60.0, 92.0, 0.0, 1, 0, 1, "FLOW", "SALE"),
            ("101_1", 8, None, None, 40.0, None, 0, 0, 0, "FLOW", "NO_ANSWER"),
            ("102_1", 8, None, 30.0, 41.0, None, 1, 0, 0, "BILLING", "SALE"),
            ("101_1", 8, None, None, None, None, 0, 0, 0, "SEM_GRUPO", "SEM_DISPOSITION"),
            ("SEM_CALLID_1", 9, 15.25, 42.75, 50.0, 10.0, 1, 0, 1, "SEM_GRUPO", "SEM_DISPOSITION"),
            ("104_SEM_SEQNUM", None, None, None, None, None, 0, 0, 0, "BILLING", "NO_ANSWER"),
        ],
        key=none_last,
    )
    assert got == expected
    assert calls.filter(F.col("Disp_c") == "N;1").count() == 1


def test_reports_on_hand_files(calls):
    hours = {r.hora: r for r in kpis.kpis_by_hour(calls).collect()}
    assert {h: r.total_chamadas for h, r in hours.items()} == {8: 5, 9: 1, None: 1}
    assert hours[8].sla15_rate == pytest.approx(1 / 3) and hours[None].sla15_rate is None
    share = {r.Disposition_Desc: r.perc_total for r in kpis.disposition_share(calls).collect()}
    assert share == {"SALE": 42.86, "NO_ANSWER": 28.57, "SEM_DISPOSITION": 28.57}
    by_hour = kpis.disposition_by_hour(calls).filter(F.col("hora").isNull()).collect()
    assert all(r.total_hora is None and r.perc_na_hora is None for r in by_hour)
    rep = {r.metrica: (r.valor, r.percentual, r.severidade) for r in quality.quality_report(calls).collect()}
    assert rep["callid_nulo"] == (1, 14.29, "CRÍTICO")
    assert rep["callstartdt_nulo"] == (1, 14.29, "CRÍTICO")
    assert rep["duplicatas_chave_unica"] == (1, 14.29, "CRÍTICO")
    assert rep["wrap_time_nulo"] == (4, 57.14, "ALERTA")
    summary = {r["Métrica"]: (r.Valor, r.Percentual, r.Status) for r in quality.executive_summary(calls).collect()}
    assert summary["Total de chamadas"] == (7.0, "100.00%", "✓")
    assert summary["Chamadas atendidas"] == (4.0, "57.1%", "✓")
    assert summary["Wrap médio (s)"][0] == pytest.approx(6.67)
    assert summary["SLA 15s (das atendidas)"] == (1.0, "25.0%", "⚠")


def test_no_readable_file_fails(spark, tmp_path):
    (tmp_path / "11.csv").write_bytes(b"\xe7\xe3;1\n")
    bad = lines_src.read_export_files(spark, str(tmp_path))
    with pytest.raises(Exception, match="no export file could be read"):
        lines_src.file_audit(bad).collect()


def test_treatment_job_fails_without_any_file(spark, tmp_path):
    from callframe.plans import treatment

    empty = spark.createDataFrame([], "file_name string, line_no int, raw binary, landed_at timestamp_ntz")
    with pytest.raises(RuntimeError, match="no readable file"):
        treatment.run_treatment(spark, empty, str(tmp_path / "run"))
