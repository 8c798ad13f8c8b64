"""End-to-end tests for the corpus pipeline, from input tables to output shards."""

from collections import Counter

import pytest

import corpus_pipeline
from feedtide.llm import __main__ as command_line
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import rows, table

ITEM = generate_text(20, 500)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = table(
        spark, "item_id BIGINT, text STRING", [(1, ITEM), (None, None)]
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder, tmp_path):
    clean = [
        (n, generate_text(100, n, lang), lang, f"source {n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    clean += [
        (None, generate_text(100, 60), None, "source 0"),
        (61, generate_text(9000, 61), "aa", None),
    ]
    invalid = [(70, None, "aa"), (71, "", "aa"), (72, "1 2 3 ...")]
    duplicates = [clean[0], (80, clean[1][1].upper()), (81, f"{clean[2][1]} kata")]
    contaminated = [(90, f"{generate_text(200, 90)} {ITEM}", "aa", "source 0")]
    docs = with_conflicting_columns(
        documents(spark, clean + invalid + duplicates + contaminated)
    )
    columns, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        id_counts[name] = Counter(doc_id for (doc_id,) in rows(docs, "doc_id"))

    for name, remaining in [
        ("language_id", duplicates + contaminated),
        ("near_duplicates", contaminated),
        ("decontamination", []),
    ]:
        assert id_counts[name] == Counter(record[0] for record in clean + remaining)
    assert set(id_counts["mixing"].values()) == {1, 2} and id_counts["mixing"][0] == 2
    assert id_counts["sharding"] == id_counts["mixing"]
    assert len(set(rows(docs, "shard", "slot"))) == docs.count()


@pytest.mark.parametrize("records", [[], [(None, None)] * 2])
def test_corpus_without_text_returns_no_rows(spark, folder, records):
    documents(spark, records).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns[-3:] == ["curve", "shard", "slot"] and result.collect() == []


def test_cli_entry_points_write_shards_and_query_results(spark, folder, monkeypatch):
    documents(
        spark, [(n, generate_text(50, n), "aa", "s") for n in range(4)]
    ).write.parquet(f"{folder}/documents.parquet")
    for module in (corpus_pipeline, command_line):
        monkeypatch.setattr(module, "build_session", lambda name: spark)
    corpus_pipeline.main([folder, f"{folder}/shards"])
    command_line.main(
        ["personal_data", "--data", folder, "--output", f"{folder}/findings"]
    )
    assert [
        spark.read.parquet(f"{folder}/{name}").count()
        for name in ("shards", "findings")
    ] == [6, 4]
