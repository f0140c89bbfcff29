"""Reading delimited text files with a preamble and malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_delimited(spark: SparkSession, paths: str | list[str], sep: str = ",", header: bool = True,
                   skip_lines: int = 0, infer_types: bool = True) -> DataFrame:
    """Read delimited text, skipping leading lines of each file and dropping bad lines.

    Lines whose field count differs from the header's are dropped, values keep
    their white space and column types are inferred.  Leading lines are
    counted per file: each file's lines are numbered in file order (the one
    step that needs line positions, so it works on the text RDD), the first
    ``skip_lines`` are removed, and the rest is parsed by the CSV reader.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    sc = spark.sparkContext
    lines = None
    for path in paths:
        part = sc.textFile(path)
        if skip_lines:
            part = part.zipWithIndex().filter(lambda t: t[1] >= skip_lines).keys()
        lines = part if lines is None else lines.union(part)
    return spark.read.csv(lines, sep=sep, header=header, inferSchema=infer_types,
                          mode="DROPMALFORMED", ignoreLeadingWhiteSpace=False,
                          ignoreTrailingWhiteSpace=False)


def list_part_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Data files of a folder written by Spark, via the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append(status.getPath().toString())
    return sorted(out)
