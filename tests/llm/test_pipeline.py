"""End-to-end pipeline tests with injected defects and edge cases. All texts and keys are fake."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from chargelake.llm.pieces import decode_tokens
from chargelake.llm.vocabulary import Vocabulary
from chargelake.sources.scratch import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text, with_conflicting_columns
from tests.support import frame, get_shuffled_columns

INSULT = "zorblax"
KEY = "q7Zk2PfW9xLm4TbV8cHs1NdY6gRj"


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    rng = random.Random(0)
    base_texts = {
        n: f"{generate_text(rng, 30)} {INSULT * (n % 5 == 0)} {generate_text(rng, 30)}"
        for n in range(400)
    }
    long_text = generate_text(rng, 3000)
    injected = [
        base_texts[1].upper().lower(),
        long_text,
        f"{long_text} more",
        f"{generate_text(rng, 40)} {KEY} ba",
    ]
    return base_texts | dict(
        enumerate([*injected, f"{generate_text(rng, 200)} {INSULT}"], 400)
    )


@pytest.fixture(scope="module")
def corpus(spark, texts, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [(n, text, "xx", "web", len(text)) for n, text in texts.items()]
    frame(spark, DOCUMENT_SCHEMA, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = frame(
        spark, "doc_id long, toxic int", [(n, int(n % 5 == 0)) for n in range(400)]
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_output_tokens_reflect_every_stage(spark, corpus, texts):
    decoded = decode_tokens(
        corpus_pipeline.run(spark, corpus), Vocabulary.load()
    ).collect()
    expected = {
        doc_id: text.replace(KEY, "[REDACTED]")
        for doc_id, text in texts.items()
        if INSULT not in text and doc_id not in (400, 402)
    }
    assert dict(decoded) == expected
    assert set(Counter(row.doc_id for row in decoded).values()) == {1, 2}


EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (1, "", "xx", "web", 0),
    (2, "ba de", None, None, None),
    (2, "ba de", None, None, None),
    (3, f"{generate_text(random.Random(1), 100_000)} {KEY}", "xx", "web", 1),
]


@pytest.mark.parametrize(
    "rows, counts", [([], [0] * 5), (EDGE_CASE_ROWS, [5, 3, 5, 5, 5])]
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus, rows, counts):
    input_df = frame(spark, DOCUMENT_SCHEMA, rows)
    results = [
        materialize(stage(spark, with_conflicting_columns(input_df), corpus), name)
        for name, stage in corpus_pipeline.STAGES
    ]
    assert all(result.dtypes == input_df.dtypes for result in results[:-1])
    assert [result.count() for result in results] == counts


@pytest.mark.parametrize(
    "name, n_shuffles", [("simhash_near_dedup", 1), ("source_mixing", 2)]
)
def test_avoids_unnecessary_shuffles_of_text_column(
    spark, corpus, configure, name, n_shuffles
):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        sum("text" in columns for columns in get_shuffled_columns(result)) == n_shuffles
    )
