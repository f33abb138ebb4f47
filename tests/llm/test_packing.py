import math
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from pillarwatch.llm.bm25 import CorpusStatistics, InvertedIndex
from pillarwatch.llm.packing import assemble_sequences, pack_documents
from pillarwatch.llm.tokens import Vocabulary
from tests.llm import corpora


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def group_by_sequence(chunks: list) -> list[list]:
    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    return [
        list(group)
        for _, group in groupby(sorted_chunks, lambda chunk: chunk.sequence_id)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_packed_chunks_reconstruct_every_document(untidy, name):
    rng = random.Random(1)
    generated_texts = [
        corpora.generate_text(rng, size)
        for size in [*rng.choices(range(1, 90), k=150), 20_000]
    ] + ["hot copy"] * 150
    generated_texts += [
        "It's  ΟΔΟΣ é ́x İ <|endoftext|> a<|startoftext|>'s \x1c\x85 12,5"
    ]
    texts = corpora.assign_random_ids(rng, [*generated_texts, *corpora.EDGE_CASE_TEXTS])
    chunks = pack_documents(
        untidy(texts), get_tokenizer_path(name), window=128, shard_tokens=10_000
    ).collect()

    reconstructed: dict[int, list[int]] = {doc_id: [] for doc_id in texts}
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (
            chunk.start == len(reconstructed[chunk.doc_id])
            and chunk.length == len(chunk.ids) // 4 > 0
        )
        reconstructed[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    encode = Tokenizer.from_file(get_tokenizer_path(name)).encode
    assert reconstructed == {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    assert all(chunk.doc_tokens == len(reconstructed[chunk.doc_id]) for chunk in chunks)

    for sequence in group_by_sequence(chunks):
        end_offsets = np.cumsum([chunk.length for chunk in sequence]).tolist()
        assert [chunk.offset for chunk in sequence] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= 128
    assert sum(chunk.length for chunk in chunks) > 0.98 * 128 * len(
        group_by_sequence(chunks)
    )


def test_packs_one_topic_per_sequence_regardless_of_partitioning(documents):
    rng = random.Random(2)
    topics = [
        "cat dog horse cow sheep goat",
        "red blue green pink black white",
        "one two three four five six",
    ]
    texts = {
        n: "the " + " ".join(rng.choices(topics[n % 3].split(), k=14))
        for n in range(48)
    }
    chunks = pack_documents(documents(texts), window=64).collect()
    assert [
        len({chunk.doc_id % 3 for chunk in sequence})
        for sequence in group_by_sequence(chunks)
    ] == [1] * 12
    assert sorted(
        pack_documents(documents(texts).coalesce(1), window=64).collect()
    ) == sorted(chunks)


def test_shard_bm25_scores_use_global_corpus_statistics(frame):
    corpus = [[5, 5, 7, 2], [5, 2], [7, 7, 7, 8, 9, 2], [9, 5, 2], [2]]
    tokens_df = frame(
        "ids binary", [(np.array(ids, "<u2").tobytes(),) for ids in corpus]
    ).repartition(2)
    statistics = CorpusStatistics.of(tokens_df, Vocabulary(10))
    index = InvertedIndex(
        np.concatenate(corpus[:3]).astype("<u2"), np.array([0, 4, 6, 12]), statistics
    )

    def compute_bm25_weight(term: int, ids: list[int]) -> float:
        doc_freq = sum(term in doc for doc in corpus)
        term_freq = Counter(ids)[term]
        idf = math.log(1 + (5 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(ids) / (16 / 5)))
        )

    expected = [
        sum(compute_bm25_weight(term, ids) for term in (2, 5, 7)) for ids in corpus[:3]
    ]
    assert index.scores(np.array(corpus[0]), 32).tolist() == pytest.approx(
        expected, rel=1e-5
    )


def test_pads_sequences_unless_length_is_power_of_two(frame):
    chunks = [(0, 2, 11, [7, 2, 2]), (0, 0, 10, [5, 6]), (1, 0, 12, [8, 2])]
    rows = [
        (*placement, len(ids), np.array(ids, "<u4").tobytes())
        for *placement, ids in chunks
    ]
    chunks_df = frame(
        "sequence_id bigint, offset bigint, doc_id bigint, length bigint, ids binary",
        rows,
    )
    result = sorted(assemble_sequences(chunks_df, window=8, pad_id=300).collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in result] == [
        [5, 6, 7, 2, 2, 300, 300, 300],
        [8, 2],
    ]
    assert [(row.doc_ids, row.offsets) for row in result] == [
        ([10, 11], [0, 2]),
        ([12], [0]),
    ]


def test_empty_table(documents):
    assert pack_documents(documents({})).collect() == []
