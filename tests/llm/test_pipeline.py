"""The corpus pipeline, stage by stage, on a small corpus."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farebox.llm.decontamination import find_benchmark_passages
from farebox.llm.personal import find_personal_data
from farebox.llm.simhash import near_duplicate_groups


@pytest.fixture(scope="module")
def stages(spark, data_folder):
    """What each stage returns, by name, after the documents themselves."""
    folder = data_folder("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = found[name] = corpus_pipeline.stored(stage(spark, docs, folder), f"test-{name}")
    return found


def test_every_stage_works_on_what_the_last_one_kept(stages):
    names = list(stages)
    assert names == ["documents", "toxicity", "near_duplicates", "benchmark_leaks", "personal_data", "packing"]
    kept = [{row[0] for row in stages[name].select("doc_id").distinct().collect()} for name in names]
    assert all(after <= before for before, after in zip(kept, kept[1:]))
    assert all(stages[name].columns == stages["documents"].columns for name in names[:-1])
    assert len(kept[4]) > len(kept[0]) / 2


def test_decisions_take_effect(spark, stages, data_folder):
    benchmark = spark.read.parquet(f"{data_folder('sf0.001')}/benchmark.parquet")
    groups = near_duplicate_groups(stages["near_duplicates"], shingle=3, distance=2)
    assert groups.groupBy("component_id").count().where("count > 1").isEmpty()
    assert find_benchmark_passages(stages["benchmark_leaks"], benchmark).isEmpty()
    left = find_personal_data(stages["personal_data"], set())
    assert left.agg(F.sum(F.expr("n_email + n_ip + n_card + n_phone"))).first()[0] == 0
    assert stages["personal_data"].where("n_chars <> length(text)").isEmpty()


def test_sequences_hold_all_that_is_left(stages):
    packed = stages["packing"].groupBy("sequence_id").agg(F.sum("length").alias("tokens"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.where("tokens > 1024 or tokens <> end").isEmpty()
    assert stages["packing"].select("doc_id").distinct().count() == stages["personal_data"].count()
