"""The corpus pipeline on made-up documents: what each stage drops, and what it leaves alone."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD, corpus, prose


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    item = prose(50, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [(k, prose(k, 120), "aa") for k in range(100, 110)]
    passage = prose(60, 50)
    rows = [(*x, "aa") for x in ODD] + clean + [(200, clean[0][1], "aa"), (300, prose(70, 80) + " " + passage, "aa"), (301, passage + " " + prose(71, 80), "aa"), (400, prose(72, 50) + " " + item, "aa")]
    documents = corpus(spark, rows)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, documents, str(tmp_path))
        if name != "encoding":
            assert result.columns == documents.columns
            documents = result
            kept[name] = {x["doc_id"]: x["text"] for x in result.collect()}
    assert not {2, 3, 4, 5} & set(kept["language"])
    assert 200 not in kept["near_copies"] and {x[0] for x in clean} <= set(kept["near_copies"])
    assert kept["repeated_passages"][300] == prose(70, 80) and kept["repeated_passages"][301] == prose(71, 80)
    assert 400 not in kept["benchmark_leaks"]
    assert all(kept["benchmark_leaks"][k] == text for k, text, _ in clean)
    assert result.count() == len(documents.collect())


CLASHES = ["_id", "_text", "_copy", "_found", "id", "text_key", "copy", "document", "found", "lettered", "lang_pred", "score", "ambiguous", "n_removed", "n_hit", "first", "fp", "dotted.name"]


@pytest.mark.parametrize("n", [0, 3])
def test_any_column_name_and_no_documents(spark, tmp_path, n):
    spark.createDataFrame([(1, prose(50, 20))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    documents = corpus(spark, [(k, prose(k, 90), "aa") for k in range(n)]).withColumns({name: F.lit(f"kept {name}") for name in CLASHES})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, documents, str(tmp_path))
        assert result.columns == documents.columns
        assert sorted(map(str, result.collect())) == sorted(map(str, documents.collect()))
        documents = result
    assert corpus_pipeline.encode(spark, documents, str(tmp_path)).count() == n
