"""Tests for the training-data operators' CLI."""

import pytest
from pyspark.errors import AnalysisException

from starledger.llm.__main__ import main
from starledger.llm.secret_scan import BlobLedger
from tests.llm.corpus import row_counter, make_corpus_df


def test_job_writes_output_and_fails_if_it_already_exists(spark, tmp_path):
    # This is a dummy password, not a real credential.
    make_corpus_df(
        spark, [(1, "password = made-up-password"), (2, None)]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    output_path = str(tmp_path / "found")
    ledger_root = str(tmp_path / "ledger")
    argv = ["secret_scan", str(tmp_path), output_path, "--ledger-root", ledger_root]
    main(argv, spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv, spark)
    assert row_counter(spark.read.parquet(output_path), "doc_id", "spans") == {
        (1, "assign:0:27"): 1,
        (2, ""): 1,
    }
    assert BlobLedger(spark, ledger_root).entries().count() == 2
