"""Where tables live and how results are written.

Outputs are replaced, never appended to, so a rerun of a job leaves exactly
one copy of its result.  Before anything is written, the output path is
checked against the job's inputs: overwriting a folder that is being read
would delete the input before the lazy plan reads it.
"""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterable
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

_PARTITION_DIR = re.compile(r"^[^=/]+=[^/]*$")


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(root, name))


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for intermediate or job output tables.

    It lies under the shared checkpoint folder the cluster names in
    ``spark.checkpoint.dir``.  Only a local master without that setting gets
    a folder of its own, since there every task runs on this machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster needs a shared folder"
            )
        root = tempfile.mkdtemp(prefix="lapse-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/lapse/{name}-{uuid.uuid4().hex[:12]}"


def _split(path: str) -> tuple[str, str, str]:
    u = urlparse(path)
    if u.scheme and len(u.scheme) > 1:
        return u.scheme, u.netloc, posixpath.normpath(u.path or "/")
    return "", "", posixpath.normpath(path)


def _same_store(a: tuple[str, str, str], b: tuple[str, str, str]) -> bool:
    if a[0] and b[0] and (a[0], a[1]) != (b[0], b[1]):
        return False
    return True


def _inside(child: str, parent: str) -> bool:
    return child == parent or child.startswith(parent.rstrip("/") + "/")


def _table_root(path: str) -> str:
    """Folder of a table, above any ``key=value`` partition folders."""
    d = path
    while _PARTITION_DIR.match(posixpath.basename(d)):
        d = posixpath.dirname(d)
    return d


def _root_paths(df: DataFrame) -> list[str]:
    """The paths that the files of a plan were read from, as they were given.

    Their number does not grow with the number of files below them.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    found = []
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        relation = leaf.relation() if leaf.nodeName().startswith("LogicalRelation") else None
        if relation is not None and relation.getClass().getSimpleName() == "HadoopFsRelation":
            paths = relation.location().rootPaths()
            found += [paths.apply(i).toString() for i in range(paths.size())]
    return found


def check_output_path(
    df: DataFrame | None, path: str, inputs: Iterable[str] = ()
) -> None:
    """Refuse an output path that is, contains or lies inside an input.

    Inputs are the paths ``df`` reads and any extra ``inputs``.  The table
    that a ``key=value`` partition folder belongs to counts as an input too,
    so nothing is written into a folder that is being read.
    """
    out = _split(path)
    guarded = [_split(p) for p in inputs]
    for store in map(_split, _root_paths(df) if df is not None else []):
        guarded += [store, (*store[:2], _table_root(store[2]))]
    for g in guarded:
        if not _same_store(out, g):
            continue
        if _inside(out[2], g[2]) or _inside(g[2], out[2]):
            raise ValueError(
                f"refusing to write {path}: it is, contains or lies in input {g[2]}"
            )


def replace_table(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    partition_by: list[str] | None = None,
    inputs: Iterable[str] = (),
) -> None:
    """Write ``df`` to ``path``, replacing whatever an earlier run left there.

    The check against the inputs runs before Spark deletes anything.
    """
    check_output_path(df, path, inputs)
    writer = df.write.mode("overwrite").format(format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_reload(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    format: str = "parquet",
    inputs: Iterable[str] = (),
) -> DataFrame:
    """Replace ``path`` with ``df`` and return the table as written.

    Reading the written table back cuts the lineage, so later stages and
    retries start from stored data instead of recomputing the whole plan.
    """
    replace_table(df, path, format=format, inputs=inputs)
    if format == "text":
        lines = spark.read.option("lineSep", "\n").text(path)
        return lines.withColumnRenamed("value", df.columns[0])
    return spark.read.format(format).load(path)
