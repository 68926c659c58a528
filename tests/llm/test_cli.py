import pytest
from pyspark.errors import AnalysisException

from patchmine.llm.cli import COMMANDS, main
from tests.helpers import rows
from tests.llm.corpus import documents


def test_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    documents(spark, [(1, "Under the MIT License."), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    command = ["licenses", "--data", str(tmp_path), "--output", str(tmp_path / "out")]
    main(command)
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
    assert rows(spark.read.parquet(str(tmp_path / "out")), "doc_id", "labels") == [
        (1, "mit"),
        (2, ""),
    ]


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(COMMANDS) <= set(capsys.readouterr().out.split())
