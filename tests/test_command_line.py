"""The command line runs the treatment and load jobs end to end."""

import json
import os

from callframe.__main__ import main
from tests.test_hand_files import FILE_08, FILE_09


def test_treat_then_load(spark, scratch, capsys):
    exports = os.path.join(scratch, "exports")
    os.makedirs(exports)
    # Made-up export files (see the hand-file tests).
    with open(os.path.join(exports, "cdr_20250729_08.csv"), "wb") as f:
        f.write(FILE_08.encode())
    with open(os.path.join(exports, "cdr_20250729_09.csv"), "wb") as f:
        f.write(FILE_09.encode())
    main(["treat", exports, os.path.join(scratch, "run")])
    paths = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert spark.read.parquet(paths["treated"]).count() == 7
    main(["load", paths["treated_csv"], "cli_test.calls", os.path.join(scratch, "bronze")])
    audit = capsys.readouterr().out
    assert "'status': 'ok'" in audit and "'loaded_rows': 7" in audit
    assert spark.table("cli_test.calls").count() == 7
    main(["reprocess", exports, "cli_test.by_day", os.path.join(scratch, "by_day"), "2025-07-29"])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"day": "2025-07-29", "rows": 7}
