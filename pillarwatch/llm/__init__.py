"""Prepare a text corpus for language-model training.

The operators take and return DataFrames. Documents have the schema ``(doc_id, text)``. All operators
follow these rules:

* Only the required columns are read, so extra input columns never cause name collisions.
* Rows with a null id are dropped. Rows are deduplicated by id, keeping the maximum value.
* Null text is treated as an empty string, and text is never truncated.
* Empty input produces an empty result with the usual schema.
* Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor reruns only its tasks.
"""
