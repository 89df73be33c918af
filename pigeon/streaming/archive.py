"""Moving landed files to an archive once their batch is committed.

A landed file may leave the landing folder only after the batch that published it
is committed: a batch that failed halfway is run again and needs its files.  The
stream's checkpoint says which files those are.  Spark's own clean-up of a file
source keeps the files of the newest batch until another one follows, so a landing
folder would never become empty.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryListener

# Files moved at the same time; a move is one request to the file system.
MOVES_AT_ONCE = 16


def _path(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _newest(spark: SparkSession, folder: str) -> int:
    """Largest batch number that names a file in a checkpoint log, -1 without one."""
    fs, path = _path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return max((int(n) for n in names if n.isdigit()), default=-1)


def committed_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Files (column ``path``) read by committed batches of a stream with one file source."""
    batch = _newest(spark, f"{checkpoint}/commits")
    if batch < 0:
        return spark.createDataFrame([], "path string")
    offsets = spark.read.text(f"{checkpoint}/offsets/{batch}", wholetext=True).first()[0]
    read_up_to = json.loads(offsets.strip().splitlines()[-1])["logOffset"]
    log = spark.read.schema("path string, batchId long").json(f"{checkpoint}/sources/0")
    # The log writes paths as URLs, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    return log.where(F.col("path").isNotNull() & (F.col("batchId") <= read_up_to)).select(path.alias("path")).distinct()


def archive_committed(spark: SparkSession, landing: str, archive: str, checkpoint: str) -> int:
    """Move every landed file of a committed batch to ``archive``; return how many.

    Files keep their place below the landing folder.  A file that is already in the
    archive is not replaced: the newcomer gets a number in its name.  Calling this
    again, or after a crash, moves what is left.
    """
    fs, root = _path(spark, landing)
    base = fs.makeQualified(root).toUri().getPath().rstrip("/") + "/"
    # Only names are read here, no contents.
    waiting = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing).select("path")
    as_path = F.regexp_replace("path", "^[a-zA-Z][a-zA-Z0-9+.-]*:/+", "/")
    done = committed_files(spark, checkpoint).select(as_path.alias("done"))
    moved = [r["path"] for r in waiting.join(done, as_path == F.col("done"), "left_semi").collect()]

    def move(name: str) -> None:
        source = spark._jvm.org.apache.hadoop.fs.Path(name)
        below = source.toUri().getPath().removeprefix(base)
        copies = 0
        while True:
            _, target = _path(spark, f"{archive}/{below}" + (f".{copies}" if copies else ""))
            if not fs.exists(target):
                break
            copies += 1
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target) and fs.exists(source):
            raise OSError(f"could not move {name} to {archive}")

    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(move, moved))
    return len(moved)


class ArchiveAfterCommit(StreamingQueryListener):
    """Archives the files of a running stream whenever one of its batches is committed."""

    def __init__(self, spark: SparkSession, query_id: str, landing: str, archive: str, checkpoint: str):
        self.args = (spark, landing, archive, checkpoint)
        self.query_id = query_id

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        if str(event.progress.id) == self.query_id and event.progress.numInputRows:
            archive_committed(*self.args)

    def onQueryTerminated(self, event) -> None:
        if str(event.id) == self.query_id:
            self.args[0].streams.removeListener(self)
