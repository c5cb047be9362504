"""Parquet tables that are replaced safely: data goes to new folders, then one small file names them.

A table's folder holds ``data/`` with every written folder and ``versions/`` with one manifest per version,
numbered from 1. A version exists once its manifest does, so a job that stops halfway leaves the version before
it in force, and readers of an older version aren't disturbed. Two writers can't both make the same version.
Nothing is deleted; old folders may be cleared away once no reader needs their versions.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The folder name of a table that isn't split by a column.
WHOLE = ""


def _files(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def latest_version(spark: SparkSession, path: str) -> int:
    """The number of the current version; 0 if there is none."""
    fs, folder = _files(spark, f"{path}/versions")
    if not fs.exists(folder):
        return 0
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    return max((int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit()), default=0)


def manifest(spark: SparkSession, path: str, version: int | None = None) -> dict:
    """``schema`` and ``folders`` (by value of the splitting column) of a version, by default the current one."""
    version = latest_version(spark, path) if version is None else version
    if not version:
        raise FileNotFoundError(f"no stored version of {path}")
    lines = spark.read.text(f"{path}/versions/{version}.json", wholetext=True).first()[0]
    return json.loads(lines)


def _commit(spark: SparkSession, path: str, version: int, content: dict) -> None:
    """Write the manifest aside and give it its name in one step, which fails if that name is taken."""
    fs, aside = _files(spark, f"{path}/versions/.{uuid.uuid4().hex}")
    _, name = _files(spark, f"{path}/versions/{version}.json")
    out = fs.create(aside, False)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()
    if fs.exists(name) or not fs.rename(aside, name):
        raise FileExistsError(f"version {version} of {path} was written by another job")


def write_version(df: DataFrame, path: str, by: str | None = None, values=None) -> int:
    """Store ``df`` as the next version and return its number.

    With ``by`` each value of that column gets a folder, and only the values in ``df`` and in ``values`` are
    replaced; the folders of all others are taken over untouched. ``by`` may not be null.
    """
    spark = df.sparkSession
    version = latest_version(spark, path)
    target = f"data/{uuid.uuid4().hex}"
    if by is None:
        df.write.parquet(f"{path}/{target}")
        folders = {WHOLE: target}
    else:
        seen, copy = Observation(), f"stored_{by}"
        text = F.col(by).cast("string")
        (df.hint("rebalance", by).observe(seen, F.collect_set(text).alias("values")).withColumn(copy, text)
         .write.partitionBy(copy).parquet(f"{path}/{target}"))
        folders = manifest(spark, path, version)["folders"] if version else {}
        for value in values or ():
            folders.pop(str(value), None)
        folders |= {value: f"{target}/{copy}={value}" for value in seen.get["values"] or []}
    _commit(spark, path, version + 1, {"schema": df.schema.jsonValue(), "folders": folders})
    return version + 1


def read_version(spark: SparkSession, path: str, version: int | None = None, values=None) -> DataFrame:
    """A stored version, by default the current one; with ``values`` only their folders are read."""
    content = manifest(spark, path, version)
    wanted = None if values is None else {str(v) for v in values}
    folders = [f"{path}/{folder}" for value, folder in sorted(content["folders"].items()) if wanted is None or value in wanted]
    schema = T.StructType.fromJson(content["schema"])
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
