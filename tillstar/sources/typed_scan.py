"""Typed reads of the raw source tables.

A raw extract is read with Parquet's own footer schema first (a metadata-only
step), checked against the declared schema, then projected with exact casts.
Only the declared columns reach the plan, so Catalyst prunes the rest and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.schemas import SOURCE_SCHEMAS

_INT_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


class SchemaMismatch(ValueError):
    """A stored file does not hold a declared column in a readable type."""


def _widens_to(stored: T.DataType, declared: T.DataType) -> bool:
    """True when every stored value is exactly representable as ``declared``."""
    if stored == declared:
        return True
    if type(stored) in _INT_RANK and type(declared) in _INT_RANK:
        return _INT_RANK[type(stored)] <= _INT_RANK[type(declared)]
    if isinstance(stored, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (
            stored.scale <= declared.scale
            and stored.precision - stored.scale <= declared.precision - declared.scale
        )
    if type(stored) in _INT_RANK and isinstance(declared, T.DecimalType):
        digits = {1: 3, 2: 5, 3: 10, 4: 19}[_INT_RANK[type(stored)]]
        return declared.precision - declared.scale >= digits
    if isinstance(stored, T.FloatType) and isinstance(declared, T.DoubleType):
        return True
    return False


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Project ``df`` onto ``schema``: same names, same order, declared types.

    Raises :class:`SchemaMismatch` when a declared column is missing or stored
    in a type that would need a lossy or guessing cast.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _widens_to(stored[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(
        [
            F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
            if stored[f.name] != f.dataType
            else F.col(f"`{f.name}`")
            for f in schema.fields
        ]
    )


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a source folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


# Stored schemas already checked in this process, keyed by the path with the
# total size, number of files and modification time of what lies under it.
_CHECKED: dict[tuple, T.StructType] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    """What changes when the files under ``path`` do; the listing stays in the JVM."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = fs.getContentSummary(jpath)
    changed = fs.getFileStatus(jpath).getModificationTime()
    return (path, content.getLength(), content.getFileCount(), changed)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of files rather than one file."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).isDirectory()


def _probe(kind: T.DataType) -> str | None:
    """SQL for a value at the edge of a type's range, which data hardly ever hold."""
    if isinstance(kind, T.DecimalType):
        text = f"-{'9' * (kind.precision - kind.scale)}.{'9' * kind.scale}"
    else:
        text = _EDGES.get(type(kind))
    return text and f"CAST('{text}' AS {kind.simpleString()})"


_EDGES = {
    T.ByteType: "-128",
    T.ShortType: "-32768",
    T.IntegerType: "-2147483648",
    T.LongType: "-9223372036854775808",
    T.FloatType: "-3e38",
    T.DoubleType: "-1e308",
    T.StringType: "\U0010ffff",
    T.DateType: "0001-01-01",
    T.TimestampType: "0001-01-01 00:00:00",
    T.TimestampNTZType: "0001-01-01 00:00:00",
    T.BooleanType: "true",
}
#: Parquet statistics can't rule these out, so they are probed on their own.
_UNSORTED = (T.BooleanType, T.TimestampType, T.TimestampNTZType)


def lacking_columns(spark: SparkSession, path: str, schema: T.StructType) -> list[str]:
    """Columns of ``schema`` that some file under ``path`` does not have.

    A column that a file lacks reads as the column's default. With a default
    at the edge of its type, only files that lack a column have rows to
    return: the statistics in the footers rule out the others, but for flags
    and timestamps, of which the columns are read. Values that the data do
    hold are told apart by counting them again without defaults.
    """

    def count(fields: list[T.StructField], with_default: bool) -> dict[str, int]:
        probes = {f.name: _probe(f.dataType) for f in fields}
        read_as = [
            T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": probes[f.name]} if with_default else None)
            for f in fields
        ]
        hits = {name: F.col(f"`{name}`") == F.expr(probe) for name, probe in probes.items()}
        rows = spark.read.schema(T.StructType(read_as)).parquet(path).where(reduce(or_, hits.values()))
        return rows.agg(*(F.count_if(hit).alias(name) for name, hit in hits.items())).first().asDict()

    lacking = []
    fields = [f for f in schema.fields if _probe(f.dataType)]
    for unsorted in (False, True):
        group = [f for f in fields if isinstance(f.dataType, _UNSORTED) == unsorted]
        found = count(group, True) if group else {}
        if suspects := [f for f in group if found[f.name]]:
            stored = count(suspects, False)
            lacking += [f.name for f in suspects if stored[f.name] != found[f.name]]
    return lacking


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType | None = None,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema.

    The stored schema is inferred (a small Spark job reading one footer)
    and checked once per set of files; of a table stored as a folder, every
    file must have the declared columns. Reading the same unchanged files
    again reuses the checked schema and skips these jobs. Columns named in
    ``optional`` may be missing and are then left out.
    """
    schema = schema or SOURCE_SCHEMAS[name]
    path = table_path(root, name)
    key = _fingerprint(spark, path)
    stored = _CHECKED.get(key)
    raw = spark.read.schema(stored).parquet(path) if stored is not None else spark.read.parquet(path)
    expected = T.StructType([f for f in schema.fields if f.name not in optional or f.name in raw.columns])
    out = conform(raw, expected, name)
    if stored is None and is_folder(spark, path):
        declared = T.StructType([raw.schema[f.name] for f in expected.fields])
        if lacking := lacking_columns(spark, path, declared):
            raise SchemaMismatch(f"{name}: a file lacks {', '.join(lacking)}")
    _CHECKED[key] = raw.schema
    return out


class SourceTables:
    """Lazily read, typed source tables of one extract folder.

    ``SourceTables(spark, root).rental`` reads ``rental`` once per instance;
    the DataFrame stays lazy, so only the columns a plan uses are scanned.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
