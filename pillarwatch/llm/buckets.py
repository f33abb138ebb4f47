"""Hash partitioning of small records into buckets that fit in a task's memory.

Records are only a few bytes each, so one Spark row per record would cost several times the payload.
Instead, a task's records for a bucket are shuffled as a single row of parallel arrays, called a *cell*.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarwatch.llm.arrays import group_offsets
from pillarwatch.llm.batches import (
    Batches,
    list_values,
    rebatch_by_rows,
    to_list_array,
    rebatch_by_group,
)
from pillarwatch.settings import get_shuffle_partitions

RECORDS_PER_BUCKET = 1 << 18

# With more cells per map task, each would hold too few records to amortise the row overhead.
_MAX_FAN_OUT = 1 << 13


@dataclass(frozen=True)
class BucketPartitioner:
    """Partitions records with the given SQL ``types`` into ``count`` hash buckets.

    With more than ``fan_out`` buckets, the shuffle runs in multiple stages. Each cell initially covers
    ``width`` adjacent buckets and is split after an extra shuffle has co-located many such cells.
    """

    types: dict[str, str]
    count: int
    width: int
    fan_out: int

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        num_records: int,
        types: dict[str, str],
        fan_out: int = _MAX_FAN_OUT,
    ) -> Self:
        """Create a partitioner with enough buckets to hold about ``num_records`` records and keep all tasks busy."""
        num_buckets = max(
            num_records // RECORDS_PER_BUCKET, 2 * get_shuffle_partitions(spark)
        )
        width = 1
        while num_buckets > width * fan_out:
            width *= fan_out
        return cls(types, num_buckets, width, fan_out)

    @property
    def schema(self) -> str:
        """The output schema of :meth:`pack`."""
        return ", ".join(
            [
                "cell bigint",
                *(
                    f"{name} array<{sql_type}>"
                    for name, sql_type in self._columns.items()
                ),
            ]
        )

    def pack(self, records: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
        """Pack records into cells. Input needs the :attr:`types` columns and a ``route`` hash to bucket by."""
        for table in rebatch_by_rows(records, RECORDS_PER_BUCKET):
            bucket_ids = (
                table["route"].to_numpy().view(np.uint64) % np.uint64(self.count)
            ).view(np.int64)
            cell_ids = bucket_ids // self.width
            order = np.argsort(
                cell_ids.astype(np.min_scalar_type(cell_ids.max())), kind="stable"
            )
            offsets = group_offsets(cell_ids[order])
            values = {name: table[name].to_numpy() for name in self.types} | {
                "route": bucket_ids
            }
            packed = {
                name: to_list_array(offsets, values[name][order])
                for name in self._columns
            }
            yield pa.record_batch({"cell": cell_ids[order[offsets[:-1]]], **packed})

    def shuffle(self, cells: DataFrame) -> DataFrame:
        """Repartition and sort cells by bucket, as required by :meth:`unpack`."""
        if self.width == 1:
            return cells.repartition("cell").sortWithinPartitions("cell")
        next_stage = replace(self, width=self.width // self.fan_out)
        num_salts = max(
            get_shuffle_partitions(cells.sparkSession) * self.width // self.count, 1
        )
        shuffled = cells.repartition(
            "cell", F.spark_partition_id() % num_salts
        ).sortWithinPartitions("cell")
        return next_stage.shuffle(
            shuffled.mapInArrow(
                lambda batches: next_stage.pack(map(self._records, batches)),
                next_stage.schema,
            )
        )

    def unpack(self, batches: Batches) -> Iterator[pa.Table]:
        """Yield one table of records per bucket."""
        final_stage = replace(self, width=1)
        for cells, offsets in rebatch_by_group(batches, "cell"):
            for start, end in pairwise(offsets):
                yield final_stage._records(cells.slice(start, end - start))

    @property
    def _columns(self) -> dict[str, str]:
        return self.types | ({"route": "bigint"} if self.width > 1 else {})

    def _records(self, cells: pa.Table | pa.RecordBatch) -> pa.Table:
        return pa.table({name: list_values(cells[name]) for name in self._columns})
