"""Size-bounded sampling for training small classifiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast


def select_sample(candidates: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Select distinct rows in `content` hash order, up to `max_rows` rows and a total `size` of `max_bytes`.

    The sample depends only on content, not on partitioning, and selecting it does not shuffle any text.
    """
    top_rows = candidates.distinct().orderBy("content").limit(max_rows).toArrow()
    selected_indices, remaining_bytes = [], max_bytes
    for index, size in enumerate(top_rows["size"].to_pylist()):
        if size <= remaining_bytes:
            selected_indices.append(index)
            remaining_bytes -= size
    return top_rows.take(np.array(selected_indices, np.int64))


def collect_sampled_rows(df: DataFrame, sample: pa.Table) -> pa.Table:
    """Collect one row per sampled `content` hash, joined with the sample's columns and sorted by that hash."""
    sample_df = broadcast(df.sparkSession.createDataFrame(sample))
    return df.join(sample_df, "content").distinct().toArrow().sort_by("content")
