"""Helpers for running vectorized code on Arrow batches inside Spark tasks."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.arrays import starts_run
from tillwise.sources.filesystem import Location
from tillwise.sources.scratch import new_scratch_path

# Target size of a chunk of whole texts processed together. Its arrays use a few dozen times this much memory.
CHUNK_BYTES = 1024 * 1024
# Below Spark's 64 MB default, because the executor and each of its workers hold several off-heap copies of a batch.
BATCH_BYTES = 8 * 1024 * 1024

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_distribution_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size, unless already configured, and distribute this library to the Python workers."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was already distributed as an archive."""
    package_dir = Path(__file__).parents[1]
    with _distribution_lock:
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        path = new_scratch_path(spark, "tillwise-sources.zip")
        Location(spark, path).write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_library.add(spark.sparkContext)


def sanitize_text(column: str = "text") -> Column:
    """Prepare text for Python workers by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices that divide a batch into chunks of about ``CHUNK_BYTES`` without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // CHUNK_BYTES
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def split_batches_by_key(
    batches: Batches, *key_columns: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever a value in ``key_columns`` changes, yielding ``(key, batch slice)`` pairs."""
    for batch in batches:
        keys = [batch[name].to_numpy(zero_copy_only=False) for name in key_columns]
        boundaries = np.flatnonzero(
            np.any([starts_run(key) for key in keys], axis=0)
        ).tolist()
        for start, end in pairwise([*boundaries, len(batch)]):
            yield tuple(key[start] for key in keys), batch[start:end]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_text_chunks(
    docs: DataFrame, func: Callable[[pa.Array, pa.Array], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to the ids and texts of a corpus, one chunk at a time."""

    def map_chunks(batches: Batches) -> Batches:
        for batch in batches:
            ids, texts = batch.columns
            for chunk in iter_chunk_slices(texts):
                yield func(ids[chunk], texts[chunk])

    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text")),
        map_chunks,
        schema,
    )


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
) -> Column:
    """Apply ``func`` to chunks of a text column as an Arrow UDF. It must return one value per text."""
    prepare_workers(spark)

    @F.arrow_udf(return_type)
    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return map_chunks(text)
