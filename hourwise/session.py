"""Session settings every job relies on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Epoch keys, calendar parts and text renderings of timestamps all depend on
    the session zone; pinning it keeps results independent of the host.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need to cut lineage or stage output write below it, so every
    executor can reach the files and a lost executor loses nothing.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example with SparkContext.setCheckpointDir)"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the shared folder."""
    return f"{shared_dir(spark)}/hourwise/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared folder and read it back.

    The written table cuts lineage: a lost executor costs at most the tasks it
    was running, and a plan that uses the table twice computes it once.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of bronze table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def ship_code_by_value() -> None:
    """Serialise this package's functions by value for Python workers.

    Pandas UDFs defined here then run on executors that do not have the
    package installed; installing it there works as well.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["hourwise"])


def ship_callable_by_value(fn) -> None:
    """Serialise the module defining a user callable by value as well.

    A transport or other callable handed to the library may live in a module
    the executors cannot import; shipping it by value keeps it runnable.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    name = getattr(module, "__name__", "")
    if module is None or name in ("__main__", "builtins") or name.startswith(("hourwise", "urllib", "pyspark")):
        return
    cloudpickle.register_pickle_by_value(module)
