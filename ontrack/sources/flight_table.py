"""The keyed flight table on Parquet: a sorted, range-partitioned snapshot.

Rows are laid out by their year cell and key range and sorted by row key
within each, so a year filter prunes folders and a row-key prefix maps to a
single key range. A table folder holds immutable snapshots under
``snapshots/`` and one small commit file per replacement under ``commits/``;
the newest commit names the current snapshot. Writing a new snapshot never
touches the one being read, so a job can read the table, merge into it and
replace it, and a failed job leaves the previous snapshot current.

A snapshot may hold only the rows that a merge brought. It then lists the older
snapshots that it changes, and readers take the latest row per key of them all, so
versions share what they have in common.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontrack.functions.keys import key_range

CELL_COLUMNS = ["row_key", "entire_row", "carrier", "year", "month", "arr_delay_minutes", "cancelled"]
TABLE_COLUMNS = CELL_COLUMNS + ["written_at"]
# Partition columns: a copy of the year cell (the cell itself stays in the
# files, byte for byte) and the key range.
YEAR_PART = "year_part"
KEY_RANGE = "key_range"
# Where a row's line stands in landing order; null for rows of a flat export.
LANDING = "landing"
LANDING_TYPE = "struct<landed_at: timestamp_ntz, file_name: string, line_no: bigint, line_id: bigint>"

# File of a snapshot that lists the older snapshots it changes, oldest first.
BELOW = "_below"

TABLE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CELL_COLUMNS]
    + [
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField(YEAR_PART, T.StringType()),
        T.StructField(KEY_RANGE, T.IntegerType()),
    ]
)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def with_layout_columns(df: DataFrame) -> DataFrame:
    """Add the key range and the year partition value of every row."""
    return df.withColumn(KEY_RANGE, key_range(F.col("row_key"))).withColumn(YEAR_PART, F.col("year"))


def laid_out(df: DataFrame) -> DataFrame:
    """Range-partition by (year, key range, row key) and sort each partition.

    Range partitioning splits a large key range over many tasks instead of
    sending it to one, and each task's rows come out sorted by row key.
    """
    return (
        with_layout_columns(df)
        .repartitionByRange(YEAR_PART, KEY_RANGE, "row_key")
        .sortWithinPartitions(YEAR_PART, KEY_RANGE, "row_key")
    )


def write_table_files(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows in the table layout to ``path`` (one snapshot's files)."""
    cols = [c for c in [*TABLE_COLUMNS, LANDING] if c in df.columns]
    laid_out(df.select(*cols)).write.mode(mode).partitionBy(YEAR_PART, KEY_RANGE).parquet(path)


def _commit_dir(root: str) -> str:
    return f"{root.rstrip('/')}/commits"


def _commit_path(root: str, number: int) -> str:
    return f"{_commit_dir(root)}/{number:015d}.commit"


def _commit_names(spark: SparkSession, root: str) -> list[str]:
    fs, commits = hadoop_fs(spark, _commit_dir(root))
    if not fs.exists(commits):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(commits) if s.getPath().getName().endswith(".commit"))


def versions(spark: SparkSession, root: str) -> list[tuple[int, str, str | None]]:
    """(number, snapshot path, note) of every version of the table that can be read, oldest first."""
    return [(int(name.split(".")[0]), *_read_commit(spark, root, name)) for name in _commit_names(spark, root)]


def current_commit(spark: SparkSession, root: str) -> tuple[str | None, str | None]:
    """(path of the current snapshot, note stored with its commit); (None, None) if none."""
    names = _commit_names(spark, root)
    return _read_commit(spark, root, names[-1]) if names else (None, None)


def _read_commit(spark: SparkSession, root: str, commit: str) -> tuple[str, str | None]:
    name, note, _ = _commit_lines(spark, root, commit)
    return f"{root.rstrip('/')}/snapshots/{name}", note or None


def _commit_lines(spark: SparkSession, root: str, commit: str) -> list[str]:
    """Snapshot name, note and last streamed batch of a commit; empty where it has none."""
    return [*_read_lines(spark, f"{_commit_dir(root)}/{commit}"), "", "", ""][:3]


def _read_lines(spark: SparkSession, path: str) -> list[str]:
    """The lines of a small text file."""
    fs, jpath = hadoop_fs(spark, path)
    fs_in = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(fs_in, "UTF-8")
        )
        return list(iter(reader.readLine, None))
    finally:
        fs_in.close()


def _write_lines(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Create a small text file; fails if it exists."""
    fs, jpath = hadoop_fs(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray("".join(f"{line}\n" for line in lines).encode("utf-8")))
    finally:
        out.close()


def layers(spark: SparkSession, snapshot: str) -> list[str]:
    """The snapshots whose rows make up a version, oldest first and itself last."""
    fs, below = hadoop_fs(spark, f"{snapshot}/{BELOW}")
    folder = snapshot.rpartition("/")[0]
    return [*(f"{folder}/{name}" for name in (_read_lines(spark, f"{snapshot}/{BELOW}") if fs.exists(below) else [])), snapshot]


def folded_through(spark: SparkSession, root: str) -> int:
    """Number of the last streamed batch that the current version includes; -1 if none."""
    names = _commit_names(spark, root)
    through = _commit_lines(spark, root, names[-1])[2] if names else ""
    return int(through) if through else -1


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the table's current snapshot, or None when it has none."""
    return current_commit(spark, root)[0]


def last_commit_number(spark: SparkSession, root: str) -> int:
    """Number of the table's newest commit; 0 if it has none.

    Read it before reading a table that is to be replaced, and pass it on.
    """
    fs, commits = hadoop_fs(spark, _commit_dir(root))
    if not fs.exists(commits):
        return 0
    names = [s.getPath().getName() for s in fs.listStatus(commits)]
    return max((int(n.split(".")[0].split("-")[0]) for n in names if n.endswith(".commit")), default=0)


class MissingKey(ValueError):
    """Rows for the table hold one without a row key."""


def replace_table(spark: SparkSession, df: DataFrame, root: str, note: str | None = None,
                  base: int | None = None, through: int | None = None, below: list[str] | None = None,
                  need_keys: bool = False) -> str:
    """Write ``df`` as a new snapshot and make it current in one commit.

    ``note`` is a line of text kept with it. ``through`` is the last streamed
    batch that ``df`` includes; by default the one that the table included before.
    ``below`` holds the snapshots that ``df`` changes, if it isn't the whole table.
    With ``need_keys`` a row without key and year raises :class:`MissingKey`, and the table stays as it was.

    The commit is the creation of one new small file, numbered one above the commit that was current
    before the write. If another writer committed meanwhile, that number is
    taken and the replacement fails instead of undoing the other's.
    """
    number = (last_commit_number(spark, root) if base is None else base) + 1
    through = folded_through(spark, root) if through is None else through
    name = f"{number:015d}-{uuid.uuid4().hex[:12]}"
    snapshot = f"{root.rstrip('/')}/snapshots/{name}"
    write_table_files(df, snapshot)
    if need_keys:
        written = spark.read.schema(TABLE_SCHEMA).option("basePath", snapshot).parquet(snapshot)
        # Only the folder of rows without a year is read.
        if not written.where(F.col(YEAR_PART).isNull() & F.col("row_key").isNull()).isEmpty():
            fs, jpath = hadoop_fs(spark, snapshot)
            fs.delete(jpath, True)
            raise MissingKey("a row has no key; the table is unchanged")
    if below:
        _write_lines(spark, f"{snapshot}/{BELOW}", [path.rpartition("/")[2] for path in below])
    _write_lines(spark, _commit_path(root, number), [name, note or "", str(through)])
    return snapshot


class TableWriter:
    """Replaces one table again and again and removes the versions no longer kept.

    It removes only versions that it wrote itself; those that were there before,
    or that others write, stay.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        # Snapshot folder of each version written here, by commit number.
        self._snapshots: dict[int, str] = {}
        # Snapshots of removed versions that later ones still need.
        self._removed: set[str] = set()

    def replace(self, df: DataFrame, note: str | None = None, base: int | None = None) -> int:
        """Make ``df`` the table's current version and return its number."""
        base = last_commit_number(self.spark, self.root) if base is None else base
        self._snapshots[base + 1] = replace_table(self.spark, df, self.root, note, base)
        return base + 1

    def change(self, updates: DataFrame, note: str | None = None, base: int | None = None) -> int:
        """Merge rows, one per key, into the table's current version and return the new one's number.

        Only these rows are written. A row of the table whose line landed later stays.
        """
        base = last_commit_number(self.spark, self.root) if base is None else base
        current = current_snapshot(self.spark, self.root)
        below = layers(self.spark, current) if current else None
        self._snapshots[base + 1] = replace_table(self.spark, updates, self.root, note, base, below=below)
        return base + 1

    def remove_old(self, keep: int) -> list[int]:
        """Remove all but the table's ``keep`` newest versions; returns the numbers removed.

        A version's commit goes first, so a version that can be listed can be read.
        Its snapshot goes when no version that is left needs it.
        """
        if keep < 1:
            raise ValueError("the current version has to be kept")
        kept = [number for number, _, _ in versions(self.spark, self.root)][-keep:]
        old = sorted(n for n in self._snapshots if n < min(kept, default=0))
        for number in old:
            self._delete(_commit_path(self.root, number))
            self._removed.add(self._snapshots.pop(number))
        needed = {path for _, snapshot, _ in versions(self.spark, self.root) for path in layers(self.spark, snapshot)}
        for snapshot in self._removed - needed:
            self._delete(snapshot)
        self._removed &= needed
        return old

    def _delete(self, path: str) -> None:
        fs, jpath = hadoop_fs(self.spark, path)
        fs.delete(jpath, True)


def read_table(spark: SparkSession, root: str, landing: bool = False) -> DataFrame:
    """The table's current rows, with their key range; empty if it has none.

    ``landing`` adds where each row's line stands in landing order.
    """
    return read_snapshot(spark, current_snapshot(spark, root), landing)


def read_snapshot(spark: SparkSession, snapshot: str | None, landing: bool = False) -> DataFrame:
    """The rows of one version of a table, as :func:`read_table` gives those of the current one."""
    placed = T.StructType([*TABLE_SCHEMA.fields, T.StructField(LANDING, T.DataType.fromDDL(LANDING_TYPE))])
    if snapshot is None:
        return spark.createDataFrame([], placed if landing else TABLE_SCHEMA).drop(YEAR_PART)
    parts = layers(spark, snapshot)
    schema = placed if landing or len(parts) > 1 else TABLE_SCHEMA
    rows = [spark.read.schema(schema).option("basePath", part).parquet(part).drop(YEAR_PART) for part in parts]
    if len(rows) == 1:
        return rows[0]
    merged = _latest_of(rows)
    return merged if landing else merged.drop(LANDING)


def _latest_of(layers_rows: list[DataFrame]) -> DataFrame:
    """Per key the row whose line landed last; of equal ones that of the last layer."""
    columns = layers_rows[0].columns
    rows = layers_rows[0].withColumn("_layer", F.lit(0))
    for number, layer in enumerate(layers_rows[1:], 1):
        rows = rows.unionByName(layer.withColumn("_layer", F.lit(number)))
    # A struct of nulls ranks lowest.
    order = F.struct(f"{LANDING}.*", "_layer")
    payload = F.struct(*[c for c in columns if c != "row_key"])
    latest = rows.groupBy("row_key").agg(F.max_by(payload, order).alias("_row"))
    return latest.select("row_key", "_row.*").select(*columns)


def scan_year(spark: SparkSession, root: str, year: int) -> DataFrame:
    """Current rows whose year cell is the year's text; reads that year's folder only."""
    snapshot = current_snapshot(spark, root)
    text = str(year)
    if snapshot is None:
        return read_table(spark, root)
    if len(layers(spark, snapshot)) > 1:
        return read_snapshot(spark, snapshot).where(F.col("year") == text)
    df = spark.read.schema(TABLE_SCHEMA).option("basePath", snapshot).parquet(snapshot)
    return df.where((F.col(YEAR_PART) == text) & (F.col("year") == text)).drop(YEAR_PART)
