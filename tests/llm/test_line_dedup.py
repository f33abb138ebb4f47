import random

from pillarwatch.llm.line_dedup import compute_keep_bitmaps, remove_repeated_lines
from pillarwatch.settings import session_options
from tests.llm import brute_force, corpora
from tests.llm.brute_force import collect_by_id


def test_line_dedup_matches_brute_force_across_batches(spark, untidy):
    rng = random.Random(1)
    common_lines = [corpora.generate_text(rng, 4) for _ in range(9)] + [
        "ÉÉÉÉÉÉÉÉÉÉ",
        "éééééééééé",
        "😀" * 9,
        " " * 10,
        "",
    ]
    formatters = [str, str.upper, " \t{}\r".format, "\x0b{}\x0c".format]

    def generate_line() -> str:
        return (
            rng.choice(formatters)(rng.choice(common_lines))
            if rng.random() < 0.6
            else corpora.generate_text(rng, 3)
        )

    generated_texts = [
        "\n".join(generate_line() for _ in range(size))
        for size in [*rng.choices(range(1, 12), k=90), 20_000]
    ]
    texts = corpora.assign_random_ids(
        rng, [*generated_texts, *corpora.EDGE_CASE_TEXTS * 2]
    )
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        result = collect_by_id(
            remove_repeated_lines(untidy(texts)), "n_lines", "n_dropped", "text"
        )
    assert result == brute_force.remove_duplicate_lines(texts)


def test_bitmaps_are_run_length_encoded_starting_with_kept_lines(documents):
    menu = "Home | About"
    texts = {
        1: f"{menu}\n{menu}",
        2: f"{menu}\n{menu}\na\nb\nc\n{menu}",
        3: f"a\n{menu}\n",
        4: None,
    }
    expected = {1: ([2],), 2: ([0, 2, 3, 1, 0],), 3: ([1, 1, 1],), 4: ([1],)}
    assert collect_by_id(compute_keep_bitmaps(documents(texts)), "keep") == expected


def test_empty_table(documents):
    assert remove_repeated_lines(documents({})).collect() == []
