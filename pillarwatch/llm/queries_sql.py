"""DuckDB equivalents of the queries in :mod:`pillarwatch.llm.queries` that can be expressed in plain SQL."""

from string import ascii_lowercase, ascii_uppercase


def _lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


_NORMALISED_WORDS = rf"coalesce(regexp_extract_all({_lower('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), [])"
_LINE_KEY = _lower(
    "trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
)

SUBSTRING_DEDUP = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS listed FROM documents),
words AS (SELECT doc_id, unnest(listed) AS word, generate_subscripts(listed, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, sha256(string_agg(word, ' ') OVER ahead) AS content FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50),
repeated AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place, true AS removed FROM repeated)
SELECT doc_id, count(word) AS n_words, count(removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (removed IS NULL), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN words USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id"""

BENCHMARK_DECONTAMINATION = f"""
WITH items AS (SELECT item_id::TEXT AS item_id, {_NORMALISED_WORDS} AS listed FROM benchmark),
ngrams AS (
    SELECT item_id, unnest([listed[first:first + 12] FOR first IN range(1, greatest(len(listed) - 11, 2))]) AS ngram
    FROM items WHERE len(listed) > 0),
split AS (SELECT doc_id, {_NORMALISED_WORDS} AS listed FROM documents),
windows AS (
    SELECT doc_id, generate_subscripts(listed, 1) AS place,
           unnest([listed[first:first + size - 1] FOR first IN range(1, len(listed) + 1)]) AS ngram
    FROM split, (SELECT DISTINCT len(ngram) AS size FROM ngrams)),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + len(ngram))) AS hit FROM windows JOIN ngrams USING (ngram))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(listed) AS n_words FROM split) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

LINE_DEDUP = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS listed FROM documents),
lines AS (SELECT doc_id, unnest(listed) AS line, generate_subscripts(listed, 1) AS place FROM split),
judged AS (
    SELECT *, length({_LINE_KEY}) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY {_LINE_KEY}) AS dropped FROM lines)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""
