"""Reading raw extracts with a declared schema, bound by column name.

Parquet extracts are read with their own footer schema and then conformed to the
declared one, so column pruning and filter pushdown still reach the scan. CSV
extracts are read as text, without inference (which would cost an extra pass over
the data), and cast by name. Header names are matched after trimming, lower-casing
and turning runs of other characters into ``_``, so ``"AREA "`` binds to ``area`` and
``"DATE OCC"`` to ``date_occ``. Values that do not cast become NULL; declared columns
missing from the extract are NULL; columns beyond the declared ones pass through.
"""

from __future__ import annotations

import re
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolscope.sources.schemas import RAW_SCHEMAS
from patrolscope.sources.sinks import path_exists


#: Session setting: ``false`` says that no CSV value has a line break, so many tasks can share a file.
LINE_BREAKS = "spark.patrolscope.csv.lineBreaks"


def normalize_name(name: str) -> str:
    """Header name as a snake_case key: ``" Vict Age "`` becomes ``vict_age``."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Declared columns first, in declared order and types, then any extra columns.

    Matching is by normalised name. A column whose type differs is cast leniently;
    a value that does not fit becomes NULL instead of failing the job.
    """
    by_key = {}
    for field in df.schema.fields:
        by_key.setdefault(normalize_name(field.name), field)
    used = set()
    cols = []
    for want in schema.fields:
        have = by_key.get(normalize_name(want.name))
        if have is None:
            cols.append(F.lit(None).cast(want.dataType).alias(want.name))
            continue
        used.add(have.name)
        c = F.col(f"`{have.name}`")
        if have.dataType != want.dataType:
            if isinstance(have.dataType, T.StringType) and isinstance(want.dataType, T.IntegralType):
                c = F.regexp_replace(c, r"\.0+\s*$", "")  # text exports may write 34 as 34.0
            c = c.try_cast(want.dataType)
        cols.append(c.alias(want.name))
    extras = [F.col(f"`{f.name}`") for f in df.schema.fields if f.name not in used]
    return df.select(*cols, *extras)


def read_csv(spark: SparkSession, paths, infer: bool = False, **options) -> DataFrame:
    """Headered CSV with quotes doubled inside quoted values. Without ``infer`` every column is text, read in one pass.

    Values may hold line breaks, so each file is read by one task; ``multiLine=False``
    splits large files that have none. Jobs take that from the setting ``LINE_BREAKS``.
    """
    reader = spark.read.options(**{"header": True, "inferSchema": infer, "escape": '"', "multiLine": True, **options})
    return reader.csv(paths)


def fill_year_from_file(raw: DataFrame, column: str = "income_year") -> DataFrame:
    """Adds ``column`` from the four-digit year in each row's file name, where the table has no such column."""
    if column in map(normalize_name, raw.columns):
        return raw
    return raw.withColumn(column, F.regexp_extract("_metadata.file_name", r"((?:19|20)\d\d)", 1).try_cast("int"))


def read_alike(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> list[DataFrame]:
    """The files under ``path`` as one table, or as one for each set of files that agree on the type of every column.

    All footers count, since files may also differ in which columns they have. Where types
    differ, halves of the files are tried on their own, so a type that changed once takes a
    few looks at the footers, not one for each file.
    """
    reader = spark.read.format(fmt).options(**options)

    errors = (PySparkException, Py4JJavaError)  # footers are read by a Spark job, whose errors may come as they are

    def differ(error: Exception) -> bool:
        return "CANNOT_MERGE_SCHEMAS" in str(error)

    try:
        return [reader.option("mergeSchema", True).load(path)]
    except errors as error:
        if not differ(error):
            raise
    files = sorted(reader.option("mergeSchema", False).load(path).inputFiles())
    reader.options(mergeSchema=True, basePath=path)
    sets, waiting = {}, [files]
    while waiting:
        some = waiting.pop()
        try:
            types = frozenset((f.name, f.dataType.json()) for f in reader.load(some).schema)
            sets[types] = sets.get(types, []) + some
        except errors as error:
            if not differ(error) or len(some) == 1:
                raise
            waiting += [some[: len(some) // 2], some[len(some) // 2 :]]
    return [reader.load(sorted(some)) for some in sets.values()]


def _stacked(parts: list[DataFrame]) -> DataFrame:
    """All rows of tables that may differ in their extra columns; those of several types become text."""
    types: dict[str, set] = {}
    for part in parts:
        for field in part.schema.fields:
            types.setdefault(field.name, set()).add(field.dataType)
    mixed = {name for name, found in types.items() if len(found) > 1}
    parts = [p.withColumns({n: F.col(f"`{n}`").cast("string") for n in p.columns if n in mixed}) if mixed else p for p in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_extract(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options
) -> DataFrame:
    """One extract, conformed to ``schema`` by name.

    Surveys often carry their year only in the name of the file; it is taken from there
    if the schema asks for ``income_year`` and the file has no such column.
    """
    if fmt == "csv":
        parts = [read_csv(spark, path, infer=False, **options)]
    else:
        parts = read_alike(spark, path, fmt, **options)
    if "income_year" in schema.fieldNames():
        parts = [fill_year_from_file(raw) for raw in parts]
    return _stacked([conform(raw, schema) for raw in parts])


def extract_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of extract ``name`` under ``source_dir``: ``<dir>/<name>.<fmt>``."""
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def extract_format(spark: SparkSession, source_dir: str, name: str) -> str:
    """``csv`` if the folder has the extract only as CSV, else ``parquet``."""
    there = {fmt: path_exists(spark, extract_path(source_dir, name, fmt)) for fmt in ("parquet", "csv")}
    return "csv" if there["csv"] and not there["parquet"] else "parquet"


def read_named_extract(spark: SparkSession, source_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Extract ``name`` (incidents, geocodes, income or stations) from ``source_dir``, Parquet or CSV."""
    fmt = fmt or extract_format(spark, source_dir, name)
    options = {"multiLine": spark.conf.get(LINE_BREAKS, "true")} if fmt == "csv" else {}
    return read_extract(spark, extract_path(source_dir, name, fmt), RAW_SCHEMAS[name], fmt, **options)
