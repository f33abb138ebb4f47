"""Column expressions for text. Comparisons are exact: no normalisation, and no case folding unless requested."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a run of characters other than Unicode whitespace and the four ASCII separators. The
# Unicode property is ten times faster in the JVM than the equivalent explicit character ranges.
TOKEN_PATTERN = r"[^\p{IsWhite_Space}\x1c-\x1f]+"


def tokenize(text: Column | str) -> Column:
    """Split text on whitespace into non-empty tokens. Return null for null input."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def has_token(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return F.regexp_like(text, F.lit(TOKEN_PATTERN))


def join_tokens(tokens: Column | str) -> Column:
    """Serialize tokens for file output, prefixing each with a space. Return null if there are none."""
    return F.when(F.size(tokens) > 0, F.concat(F.lit(" "), F.array_join(tokens, " ")))


def hash_bucket(text: Column | str, num_buckets: int) -> Column:
    """Return the first 32 bits of the text's MD5 modulo ``num_buckets``, which any SQL engine can reproduce."""
    return (
        F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % num_buckets
    ).cast("int")


def fingerprint(*columns: str) -> Column:
    """Return a SHA-256 hash of the named string columns, to replace them where only equality matters."""
    length_prefixed = [
        F.coalesce(
            F.concat(F.octet_length(name).cast("string"), F.lit(":"), name), F.lit("-")
        )
        for name in columns
    ]
    return F.unhex(F.sha2(F.concat(*length_prefixed), 256))


def filter_tokens_in_list(tokens_col: str, words: Iterable[str]) -> Column:
    """Filter the named array column to the elements in ``words``, preserving duplicates."""
    return F.expr(f"filter(`{tokens_col}`, token -> token IN ({_sql_list(words)}))")


def is_in_word_list(text: str, words: Iterable[str]) -> Column:
    """Return a filter predicate that checks whether the named column's value is in ``words``."""
    return F.expr(f"`{text}` IN ({_sql_list(words)})")


def _sql_list(words: Iterable[str]) -> str:
    """Build an IN list as one SQL string, as Column.isin makes several JVM calls per word. Both become a hash set."""
    return ", ".join(_sql_string_literal(word) for word in sorted(words)) or "NULL"


def _sql_string_literal(text: str) -> str:
    return (
        f"'{text}'" if text.isalnum() else f"CAST(X'{text.encode().hex()}' AS STRING)"
    )


def prefixes(word: Column, max_length: int) -> Column:
    """Return the prefixes of a non-empty word, up to ``max_length`` characters long."""
    lengths = F.sequence(F.lit(1), F.least(F.length(word), F.lit(max(max_length, 1))))
    return F.transform(lengths, lambda length: F.left(word, length))


def windows(word: Column | str, max_length: int) -> Column:
    """Return a sliding window of ``max_length`` characters at each position, truncated at the end of the word.

    The :func:`prefixes` of these windows are all the substrings of up to ``max_length`` characters.
    """
    return F.regexp_extract_all(
        word, F.lit(f"(?s)(?=(.{{1,{max(max_length, 1)}}}))."), 1
    )


def substrings(text: Column, lengths: Iterable[int]) -> Column:
    """Return one array of character n-grams for each of the given lengths, in text order."""
    ngrams = (
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
        for length in lengths
    )
    return F.array(*ngrams).cast("array<array<string>>")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def encode_folder_name(name: Column | str) -> Column:
    """Encode a name for any file system and locale, escaping unsafe bytes as ``~`` and two hex digits."""
    return F.replace(
        F.translate(F.url_encode(name), "%", "~"), F.lit("+"), F.lit("~20")
    )


def decode_folder_name(folder: Column) -> Column:
    """Reverse :func:`encode_folder_name`. Names that do not match the encoding are returned unchanged."""
    is_encoded = folder.rlike(r"\A(?:[A-Za-z0-9.*_-]|~[0-9A-F]{2})*+\z")
    return F.when(is_encoded, F.url_decode(F.translate(folder, "~", "%"))).otherwise(
        folder
    )


def label_value(label: Column | str) -> Column:
    """Parse a manual label as 0 or 1, ignoring surrounding spaces and decimal places. Return null if invalid."""
    return F.regexp_extract(label, r"\A *([01])(?:\.[0-9]+)? *\z", 1).try_cast("int")
