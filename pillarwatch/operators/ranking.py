"""Order statistics that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_BANDS = 4096


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark optimizes the filter into a window group limit before and after the shuffle, so each task
    shuffles at most ``limit`` rows per group, regardless of group size.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= limit)


def share_distribution(
    df: DataFrame, group: Sequence[str], share_col: str, **counts: Column
) -> DataFrame:
    """Compute the exact cumulative distribution of a share between 0 and 1, for ranks, medians and AUC.

    Returns one row per group and distinct share. Each aggregate in ``counts`` yields the count at that
    share, ``<name>_below`` for all lower shares and ``<name>_total`` for the group. Ties are aggregated
    first; running sums are then computed in parallel within narrow bands of shares, so the group-wide
    window only processes band totals.
    """
    share_counts = (
        df.groupBy(*group, share_col)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("_band", F.floor(F.col(share_col) * _NUM_BANDS))
    )
    group_window = Window.partitionBy(*group)
    band_totals = share_counts.groupBy(*group, "_band").agg(
        *(F.sum(name).alias(name) for name in counts)
    )
    band_offsets = band_totals.select(
        *group,
        "_band",
        *(
            (F.sum(n).over(group_window.orderBy("_band")) - F.col(n)).alias(
                f"{n}_below"
            )
            for n in counts
        ),
        *(F.sum(n).over(group_window).alias(f"{n}_total") for n in counts),
    )
    band_window = Window.partitionBy(*group, "_band").orderBy(share_col)
    counts_below = {
        f"{n}_below": F.col(f"{n}_below") + F.sum(n).over(band_window) - F.col(n)
        for n in counts
    }
    return (
        share_counts.join(band_offsets, [*group, "_band"])
        .withColumns(counts_below)
        .drop("_band")
    )
