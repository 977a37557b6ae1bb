import pyarrow.parquet as pq

from dueline.llm.__main__ import main
from tests.llm.corpus import documents


def test_runs_query_and_writes_output(spark, tmp_path):
    documents(spark, [(1, "same"), (2, "same")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["exact_copies", "--tables", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert pq.read_table(tmp_path / "out")["keep_id"].to_pylist() == [2, 2]
