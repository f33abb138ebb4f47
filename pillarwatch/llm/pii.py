"""PII detection and redaction using only built-in Spark functions.

Regular expressions find candidate spans, validators confirm them, and context words raise or lower their
scores. The patterns use possessive quantifiers and only match from the start of a run of their characters,
so they run in linear time and do not overflow the stack on texts of any length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillarwatch.llm.corpus import get_document_texts

# Context window on each side of a span, in code points. It stops at the adjacent match of the same pattern.
_BEFORE, _AFTER = 48, 24
_SUPPORT, _DOUBT = 0.35, 0.2

# Words suggesting that a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "release",
    "serial",
    "sku",
    "tracking",
    "version",
)
_CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "debit",
    "karte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_CONTEXT_WORDS = (
    "call",
    "cell",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "telephone",
    "teléfono",
    "téléphone",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``hint`` is a cheap prefilter regex that must match every text that ``pattern`` matches. ``score`` is
    the base confidence of a valid match, which is boosted if any ``context`` word appears nearby.
    """

    kind: str
    pattern: str
    hint: str
    is_valid: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in a string pass the Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), weight_digit
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN checksum: with its first four characters moved to the end, it must equal 1 modulo 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.regexp_count(value, F.lit("[0-9]")).between(
        min_digits, max_digits
    )


def _card_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: _digit_count_validator(min_digits, max_digits)(
        value
    ) & passes_luhn(value)


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_issuable_ssn(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


_LONG_NUMBER = r"[0-9](?:[ -]?[0-9]){12,}+"

# PII identifiable by format alone: context never lowers these scores below the default threshold.
BASIC_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
        0.9,
        ("contact", "correo", "courriel", "email", "mail", "write"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "[0-9]",
        _is_ip,
        0.75,
        ("address", "host", "ip", "server"),
    ),
    Recognizer(
        "card",
        _LONG_NUMBER,
        "[0-9]",
        _card_validator(16, 19),
        0.85,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]",
        _digit_count_validator(8, 15),
        0.75,
        _PHONE_CONTEXT_WORDS,
    ),
)

# The first two match values adjacent to another number, which the patterns above miss. Those two and IBANs
# qualify on format or checksum alone; the last three need a context word to reach the default threshold.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "adjoining_card",
        r"(?=[0-9])(?<![0-9])(?:(?<=[0-9][ -])[0-9]{16}(?![0-9])|[0-9]{16}(?=[ -][0-9]))",
        "[0-9]",
        passes_luhn,
        0.6,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "adjoining_phone",
        r"\+[0-9]{1,3}(?:[ .-]\(?[0-9]{2,4}\)?){2,5}(?= [0-9]{8})",
        "[0-9]",
        _digit_count_validator(8, 15),
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        "[0-9]",
        passes_mod_97,
        0.85,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recognizer(
        "short_card",
        _LONG_NUMBER,
        "[0-9]",
        _card_validator(13, 15),
        0.3,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "[0-9]",
        _is_issuable_ssn,
        0.3,
        ("security", "social", "ssn", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        "[0-9]",
        _digit_count_validator(10, 10),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = BASIC_RECOGNIZERS + EXTRA_RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``(doc_id, spans)`` with the valid PII matches that score at least ``threshold``.

    A span is ``(kind, start, end, score)``, with offsets in code points and an exclusive end. Spans are
    ordered by recognizer, then by start. Each recognizer finds the leftmost non-overlapping matches, and
    a match that fails validation is dropped entirely. Spans of different kinds may overlap. A null or
    empty text has no spans. Only the matches and their context are shuffled, never the full texts.
    """
    return _detect_spans(get_document_texts(docs), recognizers, threshold)


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = BASIC_RECOGNIZERS + EXTRA_RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``(doc_id, text)`` with each PII span replaced by ``[KIND]``. Overlapping spans merge into the first."""
    texts = get_document_texts(docs)
    spans = _detect_spans(texts, recognizers, threshold).select(
        "doc_id", F.inline("spans")
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = spans.withColumn(
        "resume", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
    )
    edit = F.when(
        F.col("resume") <= F.col("start"), F.struct("resume", "start", "kind")
    )
    edits = with_offsets.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(edit)).alias("cuts"), F.max("end").alias("tail")
    )

    def render_segment(edit: Column) -> Column:
        preceding_text = F.substr(
            "text", edit["resume"] + 1, edit["start"] - edit["resume"]
        )
        return F.concat(preceding_text, F.lit("["), F.upper(edit["kind"]), F.lit("]"))

    redacted = F.concat(
        F.array_join(F.transform("cuts", render_segment), ""),
        F.substr("text", F.col("tail") + 1),
    )
    return texts.join(edits, "doc_id", "left").select(
        "doc_id", F.coalesce(redacted, "text").alias("text")
    )


def _detect_spans(
    texts: DataFrame, recognizers: Sequence[Recognizer], threshold: float
) -> DataFrame:
    score = F.coalesce(
        *(
            F.when(F.col("recognizer") == i, _score(recognizer))
            for i, recognizer in enumerate(recognizers)
        )
    )
    scored = _find_candidate_matches(texts, recognizers).select(
        "doc_id",
        "recognizer",
        "ordinal",
        F.length("before").alias("gap"),
        F.length("value").alias("size"),
        score.alias("score"),
    )
    running_window = (
        Window.partitionBy("doc_id", "recognizer")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = scored.repartition("doc_id").withColumn(
        "end", F.sum(F.col("gap") + F.col("size")).over(running_window)
    )
    span = F.when(
        F.col("score") >= threshold, F.struct("recognizer", "end", "size", "score")
    )
    kinds = F.array(*(F.lit(recognizer.kind) for recognizer in recognizers))

    def to_output_span(span: Column) -> Column:
        kind = kinds[span["recognizer"]]
        start = span["end"] - span["size"]
        return F.struct(
            kind.alias("kind"),
            start.alias("start"),
            *(span[name].alias(name) for name in ("end", "score")),
        )

    return with_offsets.groupBy("doc_id").agg(
        F.transform(F.sort_array(F.collect_list(span)), to_output_span).alias("spans")
    )


def _find_candidate_matches(
    texts: DataFrame, recognizers: Sequence[Recognizer]
) -> DataFrame:
    """Return one row per regex match, with the text ``before`` and ``after`` it.

    A document without matches gets one row with null match columns. Spark does not report match offsets,
    so they are derived from the lengths of the matches and of the gaps left by splitting on the same pattern.
    """
    hint_cols = {
        hint: f"hint_{i}"
        for i, hint in enumerate(
            dict.fromkeys(recognizer.hint for recognizer in recognizers)
        )
    }
    with_hints = texts.withColumns(
        {name: F.col("text").rlike(hint) for hint, name in hint_cols.items()}
    )
    match_cols = {
        f"matches_{i}": F.when(
            F.col(hint_cols[recognizer.hint]),
            F.regexp_extract_all("text", F.lit(recognizer.pattern), 0),
        )
        for i, recognizer in enumerate(recognizers)
    }

    def with_gaps(index: int, pattern: str) -> Column:
        values = F.col(f"matches_{index}")
        gaps = F.split("text", pattern)
        match_struct = F.struct(
            F.lit(index).alias("recognizer"), values.alias("value"), gaps.alias("gaps")
        )
        return F.when(F.size(values) > 0, match_struct)

    match_structs = F.array_compact(
        F.array(
            *(
                with_gaps(i, recognizer.pattern)
                for i, recognizer in enumerate(recognizers)
            )
        )
    )
    per_recognizer = with_hints.withColumns(match_cols).select(
        "doc_id", F.inline_outer(match_structs)
    )
    context_cols = {
        name: F.slice("gaps", start, F.size("value"))
        for name, start in (("before", 1), ("after", 2))
    }
    exploded_match = F.posexplode_outer(F.arrays_zip("before", "value", "after")).alias(
        "ordinal", "match"
    )
    matches = per_recognizer.withColumns(context_cols).select(
        "doc_id", "recognizer", exploded_match
    )
    return matches.select("doc_id", "recognizer", "ordinal", "match.*")


def _score(recognizer: Recognizer) -> Column:
    """Return the context-adjusted score of a candidate match, or null if it fails validation."""
    context = F.concat_ws(
        " ", F.right("before", F.lit(_BEFORE)), F.left("after", F.lit(_AFTER))
    )

    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b").cast("int")

    score = (
        recognizer.score
        + _SUPPORT * contains_any(recognizer.context)
        - _DOUBT * contains_any(_NEGATIVE_CONTEXT_WORDS)
    )
    return F.when(
        recognizer.is_valid(F.col("value")), F.round(F.least(score, F.lit(1.0)), 2)
    )
