import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallylake.llm import queries
from tallylake.llm.tables import read_corpus_table
from tallylake.session import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus_df, generate_text

CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "row",
    "original",
    "digest",
    "leaks",
    "contaminated",
    "n_replaced",
    "size",
)


def test_each_stage_affects_only_target_rows_and_preserves_columns(spark, tmp_path):
    item = generate_text("item", 30)
    duplicate_text = generate_text("copied", 900)
    texts = [
        f"{generate_text(n, 60)} {'idiot' if n % 10 == 0 else ''}" for n in range(200)
    ]
    # The insult, benchmark leak and email address are synthetic test data.
    texts += [
        f"{generate_text('a', 60)} 1d10t",
        duplicate_text,
        f"{duplicate_text} ba",
        f"{generate_text('b', 60)} {item}",
    ]
    texts.append("write to kiko@example.org")
    rows = [
        (*row, None, "ab"[i % 2], None)
        for i, row in enumerate([*enumerate(texts), *EDGE_CASE_ROWS])
    ]
    labels = [(n, 1, int(n % 10 == 0)) for n in range(200)]
    make_corpus_df(spark, "labels", labels).write.parquet(f"{tmp_path}/labels.parquet")
    make_corpus_df(spark, "benchmark", [(0, item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs = make_corpus_df(spark, "documents", rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )

    dropped_ids, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        ids_before, docs = {row.doc_id for row in docs.collect()}, materialize(
            stage(spark, docs, str(tmp_path))
        )
        dropped_ids[name] = ids_before - {row.doc_id for row in docs.collect()}
        assert docs.dtypes == input_dtypes and docs.select(
            *CONFLICTING_COLUMNS
        ).distinct().collect() == [("mine",) * len(CONFLICTING_COLUMNS)]
    assert dropped_ids == {
        "toxicity": set(range(0, 201, 10)),
        "near_duplicates": {202, 9002, 9003},
        "decontamination": {203},
        "personal_data": set(),
    }
    pseudonymized_row = docs.where("doc_id = 204").first()
    assert "kiko" not in pseudonymized_row.text and pseudonymized_row.n_chars == len(
        pseudonymized_row.text
    )
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert mixed_df.dtypes[:-2] == input_dtypes and mixed_df.count() > 0


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        make_corpus_df(spark, name, []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "query",
    [queries.personal_data_surrogates, queries.source_mix, queries.chat_perspectives],
)
def test_native_query_plans_have_no_python_operators(
    spark, data_root, monkeypatch, query
):
    plans = []
    write_parquet = type(
        read_corpus_table(spark, f"{data_root}/sf0.001", "labels").write
    ).parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write_parquet(writer, path)

    monkeypatch.setattr("pyspark.sql.DataFrameWriter.parquet", capture_plan_and_write)
    assert materialize(query(spark, f"{data_root}/sf0.001")).count() > 0
    assert not any(
        node in plan
        for plan in plans
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "ExistingRDD")
    )
