from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from shelfwise.sources.workspace import materialize
from tests.llm.corpus import create_corpus_df, replace_words, generate_text


def run_pipeline_stages(spark, docs_df) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = materialize(stage(spark, docs_df, "unused"))
    return results


def test_each_stage_processes_previous_stage_output(spark, odd):
    clean_rows = [
        (100 + i, generate_text(100 + i, 150), "en", ["web", "books", None][i % 3])
        for i in range(30)
    ]
    # The low-quality text and the credential are synthetic test data.
    dirty_rows = [
        (50, generate_text(50, 200).upper(), "en", "web"),
        (200, replace_words(clean_rows[0][1], [70]), "en", "web"),
        (201, f"{generate_text(201, 150)} password=0123456789abcdef01", "en", "web"),
    ]
    docs_df = odd.unionByName(
        create_corpus_df(spark, clean_rows + dirty_rows), allowMissingColumns=True
    )
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    *stage_dfs, pieces_df = run_pipeline_stages(spark, docs_df).values()
    filtered, deduplicated, redacted, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )

    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    assert not filtered.keys() & {2, 3, 4, 5, 11, 50} and filtered.keys() >= {
        row[0] for row in clean_rows
    } | {200, 201}
    assert (
        filtered - deduplicated == Counter([1, 9, 13, 14, 200, 2**63 - 1])
        and deduplicated == redacted
    )
    (redacted_row,) = stage_dfs[2].exceptAll(stage_dfs[1]).collect()
    assert (
        redacted_row.text == f"{generate_text(201, 150)} password=[SECRET]"
        and redacted_row.n_chars == len(redacted_row.text)
    )
    assert mixed.keys() <= redacted.keys() and max(mixed.values()) == 2
    assert (
        Counter(row.doc_id for row in pieces_df.filter("start = 0").collect()) == mixed
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, odd, name):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd, "unused")
    assert name == "packing" or result_df.dtypes == odd.dtypes
    output_ids = {row.doc_id for row in result_df.collect()}
    assert output_ids and (name == "source_mixing" or {None, 3, 4, 5, 8} <= output_ids)


def test_empty_table(spark, empty, tmp_path):
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
