"""Tests that each pipeline stage removes its injected bad data and leaves the rest unchanged."""

from hashlib import sha256
from pathlib import Path
from random import Random

import corpus_pipeline
from depositlens.llm.staging import stage
from depositlens.sources.tables import table_path
from tests.llm.corpora import (
    edited,
    generate_random_words,
    table,
    with_conflicting_columns,
)

RNG = Random(10)
CLEAN_TEXTS = [" ".join(generate_random_words(RNG, 150)) for _ in range(60)]
ITEM, FRESH = (" ".join(generate_random_words(RNG, count)) for count in (20, 100))
# "zxq" is a placeholder for a toxic word.
TOXIC_DOCS = {
    n: " ".join(generate_random_words(RNG, 100) + ["zxq"] * 3) for n in range(100, 130)
}
DUPLICATE_DOCS = {
    200: CLEAN_TEXTS[0],
    201: " ".join(edited(RNG, CLEAN_TEXTS[1].split(), 1)),
}
REPEATED_PASSAGE_DOCS = {
    300: f"{FRESH}\n{CLEAN_TEXTS[2][:419]}",
    301: CLEAN_TEXTS[3][:419],
}
CONTAMINATED_DOCS = {400: f"it says {ITEM}"}
EDGE_CASE_DOCS = {None: "no id", 500: None, 501: "", 502: "very long " * 100_000}
ALL_DOCS = (
    dict(enumerate(CLEAN_TEXTS))
    | TOXIC_DOCS
    | DUPLICATE_DOCS
    | REPEATED_PASSAGE_DOCS
    | CONTAMINATED_DOCS
    | EDGE_CASE_DOCS
)


def write_data_dir(spark, data_dir, rows):
    rows = [(doc_id, text, None, len(text or "")) for doc_id, text in rows]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, n_chars long"
    )
    labels = [(n, int(n in TOXIC_DOCS)) for n, *_ in rows if n in range(120)]
    tables = {
        "documents": with_conflicting_columns(docs).selectExpr(
            "*", "1 score", "2 removed"
        ),
        "labels": table(spark, "labels", labels),
        "benchmark": table(spark, "benchmark", [(1, ITEM)]),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(table_path(str(data_dir), name))
    return str(data_dir)


def test_each_stage_filters_output_of_previous_stage(spark, tmp_path, monkeypatch):
    stage_outputs = {}

    def spy_stage(df, name):
        return stage_outputs.setdefault(name, stage(df, name))

    monkeypatch.setattr(corpus_pipeline, "stage", spy_stage)
    data_dir = write_data_dir(spark, tmp_path, [*ALL_DOCS.items(), (5, CLEAN_TEXTS[5])])
    token_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert list(stage_outputs) == [name for name, _ in corpus_pipeline.STAGES]

    input_dtypes = spark.read.parquet(table_path(data_dir, "documents")).dtypes
    remaining_ids = set(ALL_DOCS)
    for output_df, dropped_ids in zip(
        stage_outputs.values(), (TOXIC_DOCS, DUPLICATE_DOCS, [301], CONTAMINATED_DOCS)
    ):
        remaining_ids -= set(dropped_ids)
        rows = output_df.collect()
        assert ({row.doc_id for row in rows}, output_df.dtypes) == (
            remaining_ids,
            input_dtypes,
        )
        assert all(row.n_chars == len(row.text or "") for row in rows)
        assert {(row.document, row.score, row.removed) for row in rows} == {
            ("extra", 1, 2)
        }

    expected_texts = ALL_DOCS | {300: FRESH, 500: ""}
    assert len(token_rows) == len(remaining_ids)
    for row in token_rows:
        assert (
            row.decoded_sha256
            == sha256(expected_texts[row.doc_id].encode()).hexdigest()
        )
        assert row.n_tokens == len(row.ids)


def test_stages_clean_up_unreferenced_intermediate_tables(spark, tmp_path):
    data_dir = write_data_dir(
        spark,
        tmp_path,
        (dict(enumerate(CLEAN_TEXTS)) | TOXIC_DOCS | DUPLICATE_DOCS).items(),
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    assert corpus_pipeline.run(spark, data_dir).count() == len(CLEAN_TEXTS)

    after = set(checkpoint_dir.iterdir())
    retained_tables = [
        path.name.rpartition("-")[0] for path in after - before if path.is_dir()
    ]
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    assert sorted(retained_tables) == sorted(
        [*stage_names, "classes", "cuts", "filter", "contaminated"]
    )
    assert before <= after


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).count() == 0
