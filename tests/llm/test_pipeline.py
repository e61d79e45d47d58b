import random
from collections import Counter

import corpus_pipeline
from playmart.scratch import materialize
from tests.llm.rows import table, with_conflicting_columns

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_text(rng, num_words):
    return " ".join(
        "".join(rng.choices(["ta", "ko", "mi", "ru", "se"], k=4))
        for _ in range(num_words)
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(10)
    benchmark_text = generate_text(rng, 30)
    clean_docs = [
        (n, generate_text(rng, 200), "xx", "abc"[n % 3], 0) for n in range(30)
    ]
    edge_cases = [
        (None, generate_text(rng, 200), None, None, None),
        (30, generate_text(rng, 50_000), "xx", "a", 0),
    ]
    unknown_lang_docs = [
        (40, None, "xx", "a", 0),
        (41, "", None, "a", 0),
        (42, "404", "xx", "a", 0),
    ]
    unknown_lang_docs += [(43, "日本語", None, "a", 0)]
    duplicates = [
        clean_docs[0],
        (50, clean_docs[1][1].upper(), "xx", "b", 0),
        (51, clean_docs[2][1] + " tako", "xx", "b", 0),
    ]
    contaminated_doc = (60, f"{generate_text(rng, 100)} {benchmark_text}", "xx", "c", 0)
    table(spark, [(0, benchmark_text)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs = with_conflicting_columns(
        table(
            spark,
            [
                *clean_docs,
                *edge_cases,
                *unknown_lang_docs,
                *duplicates,
                contaminated_doc,
            ],
            DOCS_SCHEMA,
        )
    )

    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        outputs[name] = Counter(row[:5] for row in docs.collect())

    assert outputs["language_id"] == Counter(
        [*clean_docs, *edge_cases, *duplicates, contaminated_doc]
    )
    assert outputs["near_dedup"] == Counter(
        [*clean_docs, *edge_cases, contaminated_doc]
    )
    assert outputs["decontamination"] == Counter([*clean_docs, *edge_cases])
    assert (
        outputs["source_mixing"].keys() <= outputs["decontamination"].keys()
        and max(outputs["source_mixing"].values()) == 2
    )
    assert outputs["sharding"] == outputs["source_mixing"]
    assert (
        docs.select("shard", "slot").distinct().count() == outputs["sharding"].total()
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    table(spark, [], DOCS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns[5:] == ["size", "shard", "slot"] and not result.collect()
