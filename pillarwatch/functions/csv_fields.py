"""Strict splitting of CSV files into records, and of records into fields.

``from_csv`` silently repairs stray and unclosed quotes. Load jobs must quarantine such records, so
each record is validated against the quoting rules instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and avoid a JVM stack overflow on long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf'{_QUOTED_FIELD_PATTERN}|[^",]*+'
_FILE_FIELD_PATTERN = rf'(?>{_QUOTED_FIELD_PATTERN}|[^",\r\n]*+)'


def split_file(content: Column | str) -> Column:
    """Split a file into non-empty records without line terminators or BOM. A malformed record ends at the newline."""
    record_pattern = rf"\G(?:\A\uFEFF)?+({_FILE_FIELD_PATTERN}(?:,{_FILE_FIELD_PATTERN})*+|[^\n]*?)(?:\r?\n|\z)"
    return F.array_remove(F.regexp_extract_all(content, F.lit(record_pattern), 1), "")


def split_record(record: Column | str) -> Column:
    """Split a record into untrimmed fields, with empty fields as null. Return null if its quoting is invalid."""
    terminated = F.concat(record, F.lit(","))
    is_well_formed = terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)++\z")
    fields = F.regexp_extract_all(terminated, F.lit(rf"\G({_FIELD_PATTERN}),"), 1)
    return F.when(is_well_formed, F.transform(fields, _unquote_field))


def _unquote_field(field: Column) -> Column:
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )
