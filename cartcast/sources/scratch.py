"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from cartcast.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()

# Stack of active ``scratch_space`` scopes, outermost first. Each entry lists the folders to delete on exit.
_scratch_spaces: ContextVar[tuple[list[tuple[SparkSession, str]], ...]] = ContextVar(
    "scratch_spaces", default=()
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder that is removed at exit.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
            sc.setCheckpointDir(configured_dir or _get_temp_folder(sc.master))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_mounted_folder(spark: SparkSession, prefix: str) -> str | None:
    """Create a scratch folder that tasks can open by local path. Return None if the shared folder isn't mounted."""
    folder = new_scratch_path(spark, prefix)
    fs, path = files.locate(spark, folder)
    if fs.getUri().getScheme() != "file":
        return None
    fs.mkdirs(path)
    if scopes := _scratch_spaces.get():
        scopes[-1].append((spark, folder))
    return path.toUri().getPath()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the shared folder."""
    return output_dir or new_scratch_path(spark, "output")


def checkpoint(df: DataFrame, is_result: bool = False) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Best for results that are read back in full.

    With ``is_result``, the checkpoint outlives the current ``scratch_space`` and belongs to the enclosing one.
    """
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if scopes := _scratch_spaces.get()[:-1] if is_result else _scratch_spaces.get():
        folder = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        scopes[-1].append((df.sparkSession, folder))
    return checkpointed_df


def checkpoint_rdd(spark: SparkSession, cached_rdd: RDD) -> None:
    """Eagerly checkpoint a persisted RDD. Must be called before any job has read it."""
    get_shared_folder(spark)
    cached_rdd.checkpoint()
    cached_rdd.count()
    if scopes := _scratch_spaces.get():
        scopes[-1].append((spark, cached_rdd.getCheckpointFile()))


def stage(
    df: DataFrame, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Materialize ``df`` as Parquet and read it back. Best for wide results where each reader needs only a subset.

    ``compact`` uses more memory to write smaller files, which pays off for long, repeated texts.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "stage")
    df.write.options(**(files.COMPACT_PARQUET if compact else {})).partitionBy(
        *partition_by
    ).parquet(folder)
    if scopes := _scratch_spaces.get():
        scopes[-1].append((spark, folder))
    return spark.read.schema(df.schema).parquet(folder).selectExpr(*df.columns)


def retain_staged_result(df: DataFrame) -> DataFrame:
    """Let ``df`` outlive the current ``scratch_space`` without copying it. It must read only staged files."""
    if scopes := _scratch_spaces.get():
        path_segments = {
            segment for path in df.inputFiles() for segment in path.split("/")
        }
        for entry in [
            (spark, folder)
            for spark, folder in scopes[-1]
            if folder.rpartition("/")[2] in path_segments
        ]:
            scopes[-1].remove(entry)
            if len(scopes) > 1:
                scopes[-2].append(entry)
    return df


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete the folders that ``checkpoint``, ``stage`` and ``new_mounted_folder`` created in the block.

    Nothing else is ever deleted. A DataFrame used after the block must be a stored table, or be
    retained with ``checkpoint(..., is_result=True)`` or ``retain_staged_result``.
    """
    created_folders: list[tuple[SparkSession, str]] = []
    token = _scratch_spaces.set((*_scratch_spaces.get(), created_folders))
    try:
        yield
    finally:
        _scratch_spaces.reset(token)
        for spark, folder in created_folders:
            fs, path = files.locate(spark, folder)
            fs.delete(path, True)


def _get_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="cartcast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
