"""The command line: stages are reachable and arguments are checked."""

from __future__ import annotations

import pytest

from table_checks import data_dir
from featurelab.cli import main
from featurelab.sources.csv import write_csv


def test_import_csv_command(spark, tmp_path, capsys):
    csv_dir = tmp_path / "csv"
    df = spark.read.parquet(data_dir("sf0.001") + "/selection_log.parquet")
    write_csv(df.toDF(*[c.upper() for c in df.columns]), str(csv_dir / "selection_log.csv"))
    main(["import-csv", "--csv", str(csv_dir), "--out", str(tmp_path / "out"), "--tables", "selection_log"])
    assert "selection_log" in capsys.readouterr().out
    back = spark.read.parquet(str(tmp_path / "out" / "selection_log.parquet"))
    assert back.columns == ["line_no", "value"] and back.count() == df.count()


def test_unknown_method_is_rejected():
    with pytest.raises(SystemExit):
        main(["select", "--data", "/nowhere", "--method", "grid_search"])


def test_stages_read_the_written_feature_table(spark, tmp_path, capsys):
    features, log = str(tmp_path / "features"), str(tmp_path / "log")
    main(["features", "--data", data_dir("sf0.001"), "--out", features])
    main(["sample", "--features", features])
    assert "after:" in capsys.readouterr().out
    main(["select", "--features", features, "--method", "baseline", "--log", log])
    assert "linear_svc" in capsys.readouterr().out
