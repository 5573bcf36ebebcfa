"""Layer writes that replace a location whole, or not at all.

A layer is first written to a hidden staging folder beside its location.
Only when that write has succeeded, and holds at least one row, is the
previous content moved aside and the staged folder renamed into place.
Readers therefore see either the old layer or the new one, never a partial
write.  Previous content is kept beside the location under a hidden
``_<name>.replaced-<run>`` name so an operator can roll back.  Renames are
atomic on HDFS and local file systems; on object stores that emulate rename
by copying, use a table format with atomic commits instead.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hourwise.sources.files import CSV_OPTIONS, JSON_TIMESTAMP_FORMAT


# Quoted values may hold line breaks, so one task reads a CSV file whole: files are kept small,
# and compressing them costs readers no parallelism.
CSV_FILE_ROWS = 200_000


class EmptyWriteError(ValueError):
    """Raised when a write would replace a layer with zero rows."""


@dataclass
class StagedLayer:
    target: str
    staging: str
    rows: int
    metrics: dict = field(default_factory=dict)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, source: str, to: str) -> None:
    fs, p = _fs(spark, source)
    if not fs.rename(p, spark._jvm.org.apache.hadoop.fs.Path(to)):
        raise OSError(f"could not rename {source} to {to}")


def _sibling(path: str, tag: str) -> str:
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/_{name}.{tag}-{uuid.uuid4().hex[:12]}"


def _write(df: DataFrame, path: str, fmt: str, partition_by, options: dict) -> None:
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def sink_options(fmt: str) -> dict:
    if fmt == "csv":
        return {
            **CSV_OPTIONS, "maxRecordsPerFile": CSV_FILE_ROWS, "compression": "gzip", "zlib.compress.level": "BEST_SPEED",
        }
    if fmt == "json":
        return {"ignoreNullFields": "false", "timestampFormat": JSON_TIMESTAMP_FORMAT}
    return {}


def stage_layer(
    df: DataFrame,
    target: str,
    fmt: str = "parquet",
    *,
    partition_by=None,
    options: dict | None = None,
    extra_metrics: dict | None = None,
    allow_empty: bool = False,
) -> StagedLayer:
    """Write ``df`` to a fresh staging folder beside ``target``.

    The row count, and any ``extra_metrics`` aggregate columns, are collected
    by an ``Observation`` during the same write, so no second pass is needed.
    Zero rows raise ``EmptyWriteError`` unless ``allow_empty``.
    """
    spark = df.sparkSession
    staging = _sibling(target, "staging")
    metrics = {"rows": F.count(F.lit(1))}
    metrics.update(extra_metrics or {})
    obs = Observation(f"stage_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, *[c.alias(k) for k, c in metrics.items()])
    opts = sink_options(fmt)
    opts.update(options or {})
    _write(observed, staging, fmt, partition_by, opts)
    values = obs.get
    rows = int(values.get("rows", 0) or 0)
    if rows == 0 and not allow_empty:
        discard_staging(spark, staging)
        raise EmptyWriteError(f"refusing to replace {target} with zero rows")
    return StagedLayer(target, staging, rows, dict(values))


def discard_staging(spark: SparkSession, staging: str) -> None:
    """Remove a staging folder this run created."""
    fs, p = _fs(spark, staging)
    if fs.exists(p):
        fs.delete(p, True)


def publish(spark: SparkSession, staged: StagedLayer) -> str | None:
    """Move the previous content aside and rename the staged folder into place.

    Returns the folder now holding the previous content, or None.
    """
    fs, target = _fs(spark, staged.target)
    _, staging = _fs(spark, staged.staging)
    previous = None
    if fs.exists(target):
        previous = _sibling(staged.target, "replaced")
        if not fs.rename(target, spark._jvm.org.apache.hadoop.fs.Path(previous)):
            raise OSError(f"could not move {staged.target} aside")
    parent = target.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(staging, target):
        if previous is not None:
            fs.rename(spark._jvm.org.apache.hadoop.fs.Path(previous), target)
        raise OSError(f"could not publish {staged.target}")
    return previous


def publish_together(spark: SparkSession, staged: list[StagedLayer]) -> None:
    """Publish several staged layers; if one fails, put back what the others replaced."""
    done: list[tuple[StagedLayer, str | None]] = []
    try:
        for s in staged:
            done.append((s, publish(spark, s)))
    except Exception:
        path = spark._jvm.org.apache.hadoop.fs.Path
        for s, previous in reversed(done):
            fs, target = _fs(spark, s.target)
            fs.rename(target, path(s.staging))
            if previous is not None:
                fs.rename(path(previous), target)
        for s in staged:
            discard_staging(spark, s.staging)
        raise


def restore_interrupted(spark: SparkSession, target: str) -> str | None:
    """Put the latest replaced content back if a run ended between moving it aside and publishing.

    Does nothing where ``target`` exists or nothing was replaced.  Returns the
    folder that was put back.
    """
    fs, path = _fs(spark, target)
    if fs.exists(path):
        return None
    head, _, name = target.rstrip("/").rpartition("/")
    found = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{head}/_{name}.replaced-*"))
    if not found:
        return None
    latest = max(found, key=lambda f: f.getModificationTime()).getPath()
    if not fs.rename(latest, path):
        raise OSError(f"could not put {latest} back as {target}")
    return latest.toString()


def replace_layer(
    df: DataFrame,
    target: str,
    fmt: str = "parquet",
    *,
    partition_by=None,
    options: dict | None = None,
    extra_metrics: dict | None = None,
) -> StagedLayer:
    """Replace ``target`` with ``df`` whole, refusing an empty result."""
    staged = stage_layer(
        df, target, fmt, partition_by=partition_by, options=options, extra_metrics=extra_metrics
    )
    publish(df.sparkSession, staged)
    return staged


def replace_layers(layers: list[tuple[DataFrame, str, str]], allow_empty: bool = False) -> list[StagedLayer]:
    """Replace several layers so that none is published unless all were written.

    Every layer is staged first; a failure while staging discards what this
    run staged and leaves every location as it was.
    """
    staged: list[StagedLayer] = []
    try:
        for df, target, fmt in layers:
            staged.append(stage_layer(df, target, fmt, allow_empty=allow_empty))
    except Exception:
        for s in staged:
            discard_staging(layers[0][0].sparkSession, s.staging)
        raise
    if staged:
        publish_together(layers[0][0].sparkSession, staged)
    return staged


def append_together(spark: SparkSession, log: str, parts: dict[str, tuple[DataFrame, str]]) -> dict[str, list[str]]:
    """Append several DataFrames to Parquet layers so that all appends happen once, or none does.

    ``parts`` maps a name to rows and the layer they go to.  Everything is
    written below ``log`` first; renaming that folder decides the append.
    From then on its files only have to be moved into the layers, which
    ``finish_appends`` completes if this run ends midway.  Returns the files
    that each layer gained.
    """
    targets = {name: target for name, (_, target) in parts.items()}
    finish_appends(spark, log, targets)
    run = uuid.uuid4().hex[:12]
    for name, (df, _) in parts.items():
        df.write.parquet(f"{log}/_writing-{run}/{name}")
    rename(spark, f"{log}/_writing-{run}", f"{log}/decided-{run}")
    return finish_appends(spark, log, targets)


def finish_appends(spark: SparkSession, log: str, targets: dict[str, str]) -> dict[str, list[str]]:
    """Move the files of decided appends into their layers; call it before reading layers after a crash."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs, _ = _fs(spark, log)
    moved: dict[str, list[str]] = {name: [] for name in targets}
    for decided in fs.globStatus(path(f"{log}/decided-*")) or []:
        folder = decided.getPath()
        for name, target in targets.items():
            for part in fs.globStatus(path(f"{folder.toString()}/{name}/part-*")) or []:
                to = f"{target.rstrip('/')}/{part.getPath().getName()}"
                rename(spark, part.getPath().toString(), to)
                moved[name].append(to)
        rename(spark, folder.toString(), f"{log}/done-{folder.getName().split('-', 1)[1]}")
    return moved


def json_sink(df: DataFrame, path: str) -> StagedLayer:
    """Replace ``path`` with JSON Lines parts; null fields are written as null."""
    return replace_layer(df, path, "json")


def csv_sink(df: DataFrame, path: str) -> StagedLayer:
    """Replace ``path`` with a folder of headed, losslessly quoted CSV parts, each compressed with gzip."""
    return replace_layer(df, path, "csv")


def parquet_sink(df: DataFrame, path: str, partition_by=None) -> StagedLayer:
    """Replace ``path`` with Parquet parts (no row-index column is added)."""
    return replace_layer(df, path, "parquet", partition_by=partition_by)
