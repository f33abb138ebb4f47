import random

import pytest

import corpus_pipeline
from pillarwatch.sources.scratch import materialize
from tests.llm import corpora
from tests.llm.brute_force import collect_by_id

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
JUNK = range(40, 60)
COPY = 60
NEAR_COPY = 61
QUOTING = 62
WITH_NOTICE = 63
NOTICE = "Printed with the kind permission of nobody."


@pytest.fixture(scope="module")
def planted(frame, tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write a corpus with one case per stage and return its directory and texts. Low-quality texts are synthetic."""
    rng = random.Random(1)
    clean_texts = [
        corpora.generate_text(rng, rng.randint(90, 160)) + "." for _ in range(42)
    ]
    benchmark_text = clean_texts.pop()
    unique_text = clean_texts.pop()
    clean_texts[2] += f"\n{NOTICE}"
    low_quality_texts = [text.upper().replace(" ", "!! ") for text in clean_texts[3:23]]
    texts = dict(
        enumerate(
            [
                *clean_texts,
                *low_quality_texts,
                clean_texts[0],
                corpora.replace_random_words(rng, clean_texts[1], 1),
                benchmark_text,
                f"{NOTICE}\n{unique_text}",
            ]
        )
    )
    texts |= dict(
        enumerate(
            [
                *corpora.EDGE_CASE_TEXTS,
                clean_texts[0],
                corpora.generate_text(rng, 30_000),
            ],
            start=100,
        )
    )
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [*texts.items(), (5, texts[5]), (None, "no id")]
    tables = {
        "documents": frame(
            f"{DOCUMENT_SCHEMA}, keep string, kept string, score string", rows
        ),
        "labels": frame(
            "doc_id bigint, quality int", [(n, int(n not in JUNK)) for n in range(60)]
        ),
        "benchmark": frame(
            "item_id bigint, text string", [(1, benchmark_text), (2, None)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return data_dir, texts


def test_each_stage_produces_expected_output(spark, planted):
    data_dir, texts = planted
    docs_df, outputs = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert ", ".join(map(" ".join, docs_df.dtypes)) == DOCUMENT_SCHEMA
        outputs.append(collect_by_id(docs_df, "text", "n_chars"))

    high_quality_ids, line_deduped_ids, doc_deduped_ids, decontaminated_ids = (
        {n for n in output if n < 100} for output in outputs
    )
    assert high_quality_ids == line_deduped_ids == set(range(64)) - set(JUNK)
    unique_text = texts[WITH_NOTICE].removeprefix(f"{NOTICE}\n")
    assert [outputs[1][n] for n in (2, COPY, WITH_NOTICE)] == [
        (t, len(t)) for t in (texts[2], "", unique_text)
    ]
    assert doc_deduped_ids == line_deduped_ids - {NEAR_COPY}
    assert [n for n, (text, _) in outputs[2].items() if not (text or "").strip()] == [
        COPY
    ]
    assert decontaminated_ids == doc_deduped_ids - {QUOTING}
    assert {
        chunk.doc_id
        for chunk in corpus_pipeline.pack(spark, docs_df, data_dir).collect()
    } == outputs[-1].keys()


def test_pipeline_handles_empty_corpus(spark, planted, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{planted[0]}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert chunks_df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert chunks_df.collect() == []
