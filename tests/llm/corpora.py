"""Small synthetic corpora with the duplicates and edge cases that the operators must handle."""

import io
import random
from contextlib import redirect_stdout

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

CLASHING_COLUMNS = (
    "id",
    "count",
    "spans",
    "keep",
    "score",
    "n_words",
    "block",
    "offset",
    "root",
    "quality",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "a\x00b \x00",
    "non breaking　É 😀 한글",
    "x" * 700,
]


def words(rng: random.Random, num_words: int) -> list[str]:
    syllables = [
        "ka",
        "lo",
        "mi",
        "ré",
        "su",
        "tha",
        "ven",
        "zo",
        "ün",
        "pra",
        "dis",
        "o",
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def assign_random_ids(
    rng: random.Random, texts: list[str | None]
) -> dict[int, str | None]:
    """Assign unique random IDs from a range that includes negative values and values beyond 32 bits."""
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def generate_corpus_with_duplicates(seed: int) -> dict[int, str | None]:
    """Generate exact and near duplicates, shared passages around 50 words and 200 bytes, repetitive and long texts."""
    rng = random.Random(seed)
    base_texts = [generate_text(rng, rng.randint(60, 300)) for _ in range(20)]
    passage = words(rng, 90)
    long_text = generate_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *base_texts,
        *base_texts[:3] * 3,
        long_text,
        long_text[1000:9000],
    ]
    texts += [
        replace_random_words(rng, text, num_edits)
        for text in base_texts[:8]
        for num_edits in (1, 4)
    ]
    texts += [
        base_texts[9].replace(" ", " \n\t"),
        f"{base_texts[10]} twice {base_texts[10]}",
        "la " * 400,
        "la " * 60,
        "ab" * 101,
    ]
    for size in range(20, 60):
        start = rng.randrange(len(passage) - size)
        texts.append(
            f"{generate_text(rng, size % 7)} {' '.join(passage[start : start + size])} {generate_text(rng, size % 5)}"
        )
    for size in range(196, 204):
        shared_substring = "".join(rng.choices("abcdefgh ", k=size))
        texts += [
            f"{generate_text(rng, 30)}<{shared_substring}>",
            f"[{shared_substring}]{generate_text(rng, 30)}",
        ]
    return assign_random_ids(rng, texts)


def given(
    folder: str, table_name: str, key: str = "doc_id", value: str = "text"
) -> dict:
    """Read a sample table's ``key`` and ``value`` columns into a dict."""
    return dict(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=[key, value])
            .to_pydict()
            .values()
        )
    )


def is_one_pass(df: DataFrame) -> bool:
    """Return whether the physical plan calls the Python UDF exactly once and has no joins or shuffles."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    plan = stdout.getvalue()
    return (
        plan.count("measured(") == 1 and "Exchange" not in plan and "Join" not in plan
    )
