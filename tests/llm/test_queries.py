"""Compare corpus queries on the sample tables with reference SQL or brute-force implementations."""

import os
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from pillarwatch.llm import queries, queries_sql
from tests.comparison import assert_same_result
from tests.llm import brute_force, corpora
from tests.llm.brute_force import collect_by_id


@pytest.fixture(scope="module")
def smallest(sample_tables) -> str:
    return f"{sample_tables}/sf0.001"


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.benchmark_decontamination, queries_sql.BENCHMARK_DECONTAMINATION),
        (queries.line_dedup, queries_sql.LINE_DEDUP),
    ],
    ids=["passages", "benchmark", "lines"],
)
def test_query_matches_reference_sql(spark, smallest, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{smallest}/{table}.parquet'"
            )
        assert_same_result(query(spark, smallest), connection, statement)


def test_suffix_array_dedup_digests_match_brute_force(spark, smallest):
    expected = brute_force.remove_duplicate_substrings(
        corpora.given(smallest, "documents"), 200
    )
    result = collect_by_id(
        queries.suffix_array_dedup(spark, smallest),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert result == {
        k: (*sizes, len(spans), sha256(kept_bytes).hexdigest())
        for k, (*sizes, spans, kept_bytes) in expected.items()
    }


def test_pii_counts_and_digests_match_brute_force(spark, larger_folder):
    texts = corpora.given(larger_folder, "documents")
    kinds = ("email", "ip", "card", "phone")
    rows = queries.personal_data(spark, larger_folder).collect()
    assert len(rows) == len(texts) and all(
        any(row[f"n_{kind}"] for row in rows) for kind in kinds
    )
    for row in rows:
        spans = brute_force.find_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in kinds] == [
            sum(span[0] == kind for span in spans) for kind in kinds
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.spans.split(",")[: len(serialized_spans)] == serialized_spans


def test_packed_chunk_checksums_match_tokenizer_output(spark, smallest):
    encode = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ).encode
    texts = corpora.given(smallest, "documents")
    token_ids = {
        k: np.array([*encode(text, add_special_tokens=False).ids, 2], "<u4")
        for k, text in texts.items()
    }
    chunks = queries.retrieval_packing(spark, smallest).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids.values()))
    assert all(
        chunk.ids_crc32
        == zlib.crc32(token_ids[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
