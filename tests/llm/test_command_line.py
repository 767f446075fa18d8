"""Tests that corpus jobs run from the command line and accept their parameters as options."""

from depositlens.llm.__main__ import main
from tests.llm.corpora import write_corpus
from tests.support.comparing import collect_rows


def test_job_accepts_options_and_writes_output(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, documents=[(1, "one two three")])
    main(
        [
            "document_token_counts",
            data_dir,
            "--limit",
            "2",
            "--output",
            f"{tmp_path}/counts",
        ]
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/counts")) == [(1, 13, 3, True)]
