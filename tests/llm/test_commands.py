import json

import pytest

from bedpulse.llm.__main__ import COMMANDS, main
from bedpulse.llm.statements import EXACT_DEDUP_SQL
from tests.llm.corpus import run_reference_sql, normalize_rows


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(COMMANDS) <= set(capsys.readouterr().out.split())


def test_command_writes_output_and_reports_row_count(
    spark, sample_dir, tmp_path, capsys
):
    target = str(tmp_path / "owners")
    expected = run_reference_sql(EXACT_DEDUP_SQL, sample_dir)
    main(["find-exact-copies", sample_dir, target])
    assert json.loads(capsys.readouterr().out) == {"rows": len(expected)}
    assert normalize_rows(spark.read.parquet(target)) == expected
