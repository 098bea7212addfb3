"""End-to-end tests for the corpus pipeline that check the output of each stage."""

import re
from importlib.resources import files

from pyspark.sql import DataFrame

import corpus_pipeline
from tagcrate.llm.queries import read_table
from tagcrate.plans.staging import materialize
from tests.helpers import collect_multiset, collect_rows, make_df
from tests.llm.corpus import make_documents_df, make_edge_case_documents


def ids_of(df: DataFrame) -> set[int]:
    return {doc_id for (doc_id,) in collect_rows(df.select("doc_id"))}


def run_pipeline_stages(
    spark, docs_df: DataFrame, data_dir: str
) -> dict[str, DataFrame]:
    """Run all stages, asserting that each filter returns an unmodified subset of its input."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, docs_df, data_dir))
        if name != "packing":
            assert results[name].dtypes == docs_df.dtypes
            assert collect_multiset(results[name]) <= collect_multiset(docs_df)
        docs_df = results[name]
    return results


def without_labels(data_dir) -> str:
    make_df([], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_targeted_documents_and_retains_clean_ones(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    clean_labels_df = labels_df.where("quality = 1 AND toxic = 0")
    text = (
        docs_df.join(clean_labels_df, "doc_id")
        .where("n_chars > 2000")
        .orderBy("doc_id")
        .first()
        .text
    )
    duplicates_df = make_documents_df(
        [(-3, text + " " * 99), (-2, text + "\n"), (-1, text + " Ending.")]
    )
    results = run_pipeline_stages(
        spark, docs_df.unionByName(duplicates_df, allowMissingColumns=True), sample_dir
    )
    retained_ids = {name: ids_of(df) for name, df in results.items()}

    def retention_rate(ids: set[int], stage: str) -> float:
        return len(ids & retained_ids[stage]) / len(ids)

    assert retention_rate(ids_of(labels_df.where("quality = 0")), "quality") < 0.05
    assert (
        retention_rate(ids_of(labels_df.where("quality = 1 AND toxic = 1")), "toxicity")
        < 0.2
    )
    assert retention_rate(ids_of(clean_labels_df), "toxicity") > 0.98
    assert [sorted(n for n in ids if n < 0) for ids in retained_ids.values()][1:4] == [
        [-3, -2, -1],
        [-3, -1],
        [-3],
    ]
    assert retained_ids["packing"] == retained_ids["near_dedup"]


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, tmp_path):
    results = run_pipeline_stages(
        spark, make_edge_case_documents(), without_labels(tmp_path)
    )
    assert sorted(collect_rows(results["near_dedup"].select("doc_id"))) == [
        (-(2**63),),
        (7,),
        (8,),
        (9,),
        (11,),
        (11,),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents_df([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, without_labels(tmp_path)).collect() == []


def test_readme_example_runs(capsys, sample_dir):
    readme = files("tagcrate.llm").joinpath("README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example.replace('"data"', repr(sample_dir)), {})
    assert "only showing top 20 rows" in capsys.readouterr().out
