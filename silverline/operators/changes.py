"""Keyed upserts, change feeds, time travel and table constraints as DataFrame operators.

A versioned table is kept as an append-only change log, one partition per
version, holding ``insert``, ``update_preimage``, ``update_postimage`` and
``delete`` rows with ``_commit_version`` and ``_commit_timestamp``. Any past state is a
grouped "latest row per key" over the log, so nothing rewrites old files.

Two ways to build the log:

* ``upsert`` / ``change_feed`` merge one arriving batch into the current state
  (a full outer join on the keys), the path for batches that arrive over time.
* ``replay_changes`` derives the log of a whole ordered series of batches in a
  single pass: the previous state of a key at version V is the row of the last
  earlier version that touched it, found with one window over the key. Keys
  are unique within an accepted batch, so each window holds at most one row per
  version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from silverline.operators.definition import define_table, read_parquet_if_there, required_columns, stored_definition

INSERT = "insert"
PRE = "update_preimage"
POST = "update_postimage"
DELETE = "delete"
CHANGE_COLUMNS = ("_change_type", "_commit_version", "_commit_timestamp")


class ConstraintViolation(ValueError):
    """A batch breaks the target table's constraints and must not be written."""


# -- table constraints -------------------------------------------------------

def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with the number of NULLs per required column (one pass)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def require_not_null(df: DataFrame, columns: Sequence[str]) -> None:
    """Reject a batch that has NULL in a required column (one aggregate before the write)."""
    row = null_counts(df, columns).first()
    bad = {c: row[c] for c in columns if row[c]}
    if bad:
        raise ConstraintViolation(f"NULL in required columns: {bad}")


def guard_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Streaming form of ``require_not_null``: the query fails on the first NULL."""
    missing = F.lit(False)
    for c in columns:
        missing = missing | F.col(c).isNull()
    # A filter decides about every row, so the check cannot be optimised away.
    fail = F.raise_error(F.lit("NULL in a required column")).cast("boolean")
    return df.filter(F.when(missing, fail).otherwise(F.lit(True)))


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align a batch to the target's columns by name; unknown or missing columns are rejected."""
    target = [f.name for f in schema.fields]
    extra = sorted(set(df.columns) - set(target))
    missing = sorted(set(target) - set(df.columns))
    if extra or missing:
        raise ConstraintViolation(f"columns do not match the table: unknown {extra}, missing {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def evolve_schema(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append with additive schema evolution: each side has NULL for columns it lacks."""
    return existing.unionByName(incoming, allowMissingColumns=True)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur on more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")


def validate_batches(batches: DataFrame, batch: str, keys: Sequence[str],
                     required: Sequence[str]) -> DataFrame:
    """Per batch: ``row_count``, ``null_rows``, ``repeated_keys`` and ``accepted``.

    A batch is accepted when no row has NULL in a required column and no key
    occurs on more than one of its rows. Both checks are aggregates, so the
    batches are validated together in one scan.
    """
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    sizes = batches.groupBy(batch).agg(F.count(F.lit(1)).alias("row_count"),
                                       F.count_if(any_null).alias("null_rows"))
    repeated = (duplicate_keys(batches, [batch, *keys])
                .groupBy(batch).agg(F.count(F.lit(1)).alias("repeated_keys")))
    return (sizes.join(repeated, batch, "left")
                 .withColumn("repeated_keys", F.coalesce("repeated_keys", F.lit(0)).cast("long"))
                 .withColumn("accepted", (F.col("null_rows") == 0) & (F.col("repeated_keys") == 0)))


def accepted_rows(batches: DataFrame, report: DataFrame, batch: str) -> DataFrame:
    """Rows of accepted batches only. The report has one row per batch."""
    ok = report.filter("accepted").select(batch)
    return batches.join(ok, batch, "left_semi")


# -- one batch at a time -----------------------------------------------------

def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           update_columns: Sequence[str], check_source: bool = True) -> DataFrame:
    """The target after merging ``source`` on ``keys``.

    Matched keys take ``update_columns`` from the source, even when NULL;
    unmatched source rows are inserted; other target rows are kept. NULL keys
    never match. More than one source row for a key is an error.
    """
    if check_source and duplicate_keys(source, keys).limit(1).count():
        raise ConstraintViolation("more than one source row matches a target key")
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in target.columns], F.lit(True).alias("_in_s"))
    cond = [F.col(f"t_{k}") == F.col(f"s_{k}") for k in keys]
    j = t.join(s, cond, "full_outer")
    out = []
    for c in target.columns:
        tc, sc = F.col(f"t_{c}"), F.col(f"s_{c}")
        if c in keys:
            val = F.when(F.col("_in_t").isNotNull(), tc).otherwise(sc)
        elif c in update_columns:
            val = F.when(F.col("_in_s").isNotNull(), sc).otherwise(tc)
        else:
            val = F.when(F.col("_in_t").isNotNull(), tc).otherwise(sc)
        out.append(val.alias(c))
    return j.select(*out)


def change_feed(target: DataFrame, source: DataFrame, keys: Sequence[str],
                update_columns: Sequence[str], version: int, at: Column | str | None = None) -> DataFrame:
    """Change rows of merging ``source`` into ``target`` as version ``version``.

    A new key gives an ``insert``; a matched key gives an ``update_preimage``
    (the target row) and an ``update_postimage`` (the merged row), even when no
    value changes.
    """
    at_col = F.current_timestamp() if at is None else (F.lit(at).cast("timestamp") if isinstance(at, str) else at)
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    j = s.join(t, [F.col(f"s_{k}") == F.col(f"t_{k}") for k in keys], "left")
    post = F.struct(*[(F.col(f"s_{c}") if (c in keys or c in update_columns) else
                       F.coalesce(F.col(f"t_{c}"), F.col(f"s_{c}"))).alias(c) for c in cols])
    pre = F.struct(*[F.col(f"t_{c}").alias(c) for c in cols])
    matched = F.col("_in_t").isNotNull()
    rows = F.when(matched, F.array(F.struct(pre.alias("r"), F.lit(PRE).alias("k")),
                                   F.struct(post.alias("r"), F.lit(POST).alias("k"))))\
            .otherwise(F.array(F.struct(post.alias("r"), F.lit(INSERT).alias("k"))))
    return (j.select(F.explode(rows).alias("x"))
             .select("x.r.*", F.col("x.k").alias("_change_type"),
                     F.lit(version).cast("long").alias("_commit_version"),
                     at_col.alias("_commit_timestamp")))


# -- a whole series of batches -----------------------------------------------

def replay_changes(batches: DataFrame, version: str, keys: Sequence[str], value_columns: Sequence[str],
                   at: Column | None = None, base: DataFrame | None = None) -> DataFrame:
    """The change log of applying accepted batches in ascending ``version`` order.

    Every key of version V that was touched by an earlier version yields a
    pre-image (the values of that earlier version) and a post-image; a key seen
    for the first time yields an insert. ``base`` is the table before the first
    batch (default: empty). ``at`` gives the commit timestamp (default: now).
    """
    at_col = F.current_timestamp() if at is None else at
    vals = F.struct(*[F.col(c) for c in value_columns])
    w = Window.partitionBy(*keys).orderBy("_commit_version")
    staged = batches.select(*keys, F.col(version).cast("long").alias("_commit_version"),
                            vals.alias("_post"), at_col.alias("_commit_timestamp"))
    if base is not None:  # its rows have no version and sort first
        staged = staged.unionByName(base.select(*keys, vals.alias("_post")), allowMissingColumns=True)
    staged = staged.withColumn("_pre", F.lag("_post").over(w)).filter(F.col("_commit_version").isNotNull())
    kinds = F.when(F.col("_pre").isNull(),
                   F.array(F.struct(F.col("_post").alias("v"), F.lit(INSERT).alias("k"))))\
             .otherwise(F.array(F.struct(F.col("_pre").alias("v"), F.lit(PRE).alias("k")),
                                F.struct(F.col("_post").alias("v"), F.lit(POST).alias("k"))))
    return (staged.select(*keys, "_commit_version", "_commit_timestamp", F.explode(kinds).alias("x"))
                  .select(*keys, *[F.col(f"x.v.{c}").alias(c) for c in value_columns],
                          F.col("x.k").alias("_change_type"), "_commit_version", "_commit_timestamp"))


def changes_since(changes: DataFrame, starting_version: int) -> DataFrame:
    """Change rows of versions ``starting_version`` and later (partition-pruned)."""
    return changes.filter(F.col("_commit_version") >= F.lit(starting_version))


def snapshot_as_of(changes: DataFrame, keys: Sequence[str], version: int,
                   value_columns: Sequence[str] | None = None) -> DataFrame:
    """The table as it stood at ``version``: per key, the latest post-image or insert.

    Keys that were deleted last are gone. A grouped ``max_by`` (not a window), so
    a key with a long history is combined map-side.
    """
    vals = value_columns or [c for c in changes.columns if c not in keys and c not in CHANGE_COLUMNS]
    live = changes.filter((F.col("_commit_version") <= F.lit(version)) & (F.col("_change_type") != PRE))
    latest = live.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in vals], (F.col("_change_type") == DELETE).alias("_gone")),
                 F.col("_commit_version")).alias("_v"))
    return latest.filter(~F.col("_v._gone")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in vals])


def version_history(changes: DataFrame, version_col: str = "version") -> DataFrame:
    """One row per version, newest first: operation, commit time, inserted, updated and deleted rows.

    The first version is a ``write``; later ones are ``merge``.
    """
    h = changes.groupBy("_commit_version").agg(
        F.max("_commit_timestamp").alias("committed_at"),
        F.count_if(F.col("_change_type") == INSERT).alias("inserted_rows"),
        F.count_if(F.col("_change_type") == POST).alias("updated_rows"),
        F.count_if(F.col("_change_type") == DELETE).alias("deleted_rows"))
    first = F.min("_commit_version").over(Window.partitionBy(F.lit(0)))
    # One row per version: the window spans the version list, which is metadata-sized.
    return (h.withColumn("operation", F.when(F.col("_commit_version") == first, "write").otherwise("merge"))
             .select(F.col("_commit_version").cast("int").alias(version_col), "operation",
                     "committed_at", "inserted_rows", "updated_rows", "deleted_rows")
             .orderBy(F.desc(version_col)))


def states_per_version(post_rows: DataFrame, version: str, keys: Sequence[str],
                       value_columns: Sequence[str], versions: Sequence[int]) -> DataFrame:
    """Every key's values as they stood after each listed version, from its first version on.

    ``post_rows`` holds each key's rows from the versions that touched it (at
    most one per version). One row per (version, key) with the key present.
    """
    held = _held_values(post_rows, version, keys, value_columns)
    first_and_on = F.filter(_versions(versions), lambda v: (v >= F.col("_ver")) & (v < F.col("_next")))
    return held.select(F.explode(first_and_on).alias(version), *keys, *[F.col(f"_now.{c}").alias(c) for c in value_columns])


def _versions(versions: Sequence[int]) -> Column:
    return F.array(*[F.lit(int(v)).cast("long") for v in sorted(versions)]).cast("array<bigint>")


def _held_values(post_rows: DataFrame, version: str, keys: Sequence[str], value_columns: Sequence[str]) -> DataFrame:
    """Each key's values (``_now``) with the version they came with (``_ver``), the next
    version that touched the key (``_next``), and the values before (``_past``)."""
    by_key = Window.partitionBy(*keys).orderBy("_ver")
    rows = post_rows.select(*keys, F.col(version).cast("long").alias("_ver"),
                            F.struct(*[F.col(c) for c in value_columns]).alias("_now"))
    return rows.select("*", F.coalesce(F.lead("_ver").over(by_key), F.lit(2**63 - 1)).alias("_next"),
                       F.lag("_now").over(by_key).alias("_past"))


def changes_per_version(post_rows: DataFrame, version: str, keys: Sequence[str],
                        value_columns: Sequence[str], versions: Sequence[int]) -> DataFrame:
    """For every listed version V and every key that existed before V: values before and after V.

    ``post_rows`` holds each key's rows from the versions that touched it (at
    most one per version). Keys untouched by V appear with equal before and
    after values. The per-key history is bounded by the number of versions.
    """
    held = _held_values(post_rows, version, keys, value_columns)
    while_held = F.filter(_versions(versions), lambda v: (v < F.col("_next")) & (
        (v > F.col("_ver")) | (v == F.col("_ver")) & F.col("_past").isNotNull()))
    per = held.select(*keys, "_ver", "_now", "_past", F.explode(while_held).alias("_v"))
    before = F.when(F.col("_v") == F.col("_ver"), F.col("_past")).otherwise(F.col("_now"))
    return per.select(F.col("_v").alias(version), *keys, F.col("_now").alias("after"), before.alias("before"))


# -- storage -------------------------------------------------------------------

LOAD = "load"
WITHDRAW = "withdraw"


class VersionedTable:
    """A keyed table that stays readable at every version.

    ``{root}/_definition`` names its columns and those that must be filled.
    ``{root}/_change_log`` holds the change rows, one Parquet partition per version.
    ``{root}/state/v=N`` holds the whole table after version N, the newest of a
    load; it saves readers the log. ``{root}/_versions`` lists the finished versions
    and the batch that each one loaded or withdrew. A load writes that list last, so
    what a stopped load has left behind is never read, and repeating the load
    replaces it. One job at a time may write.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str],
                 value_columns: Sequence[str], definition: StructType | None = None):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.value_columns = list(value_columns)
        self.definition = define_table(spark, root, definition) if definition else stored_definition(spark, root)
        self.log_path = f"{root}/_change_log"
        self._finished: list[Row] | None = None

    def state_path(self, version: int) -> str:
        return f"{self.root}/state/v={version}"

    # What is there.

    def finished(self) -> list[Row]:
        """The finished versions, ascending, with the batch that each one loaded or withdrew."""
        if self._finished is None:
            known = read_parquet_if_there(self.spark, f"{self.root}/_versions", "version long, batch long, operation string")
            self._finished = sorted(known.collect())  # one row per version
        return self._finished

    def versions(self) -> list[int]:
        """All versions, ascending."""
        return [r.version for r in self.finished()]

    def latest_version(self) -> int | None:
        return max(self.versions(), default=None)

    def loaded_batches(self) -> dict[int, int]:
        """The version of every batch that was loaded, also of those withdrawn since."""
        return {r.batch: r.version for r in self.finished() if r.operation == LOAD}

    def log(self, versions: Sequence[int] | None = None) -> DataFrame:
        """The change rows of all finished versions, or of the given ones."""
        if self.definition is None:
            raise ValueError("the table is not defined yet")
        rows = read_parquet_if_there(self.spark, self.log_path, StructType([
            *[StructField(c, self.definition[c].dataType) for c in [*self.keys, *self.value_columns]],
            StructField("_change_type", StringType()), StructField("_commit_timestamp", TimestampType()),
            StructField("_commit_version", LongType())]))
        return rows.filter(F.col("_commit_version").isin(list(self.versions() if versions is None else versions)))

    def current(self) -> DataFrame:
        latest = self.latest_version()
        if latest is None:
            raise ValueError("the table has no version yet")
        columns = StructType([StructField(c, self.definition[c].dataType) for c in [*self.keys, *self.value_columns]])
        try:
            return self.spark.read.schema(columns).parquet(self.state_path(latest))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.as_of(latest)

    def as_of(self, version: int) -> DataFrame:
        return snapshot_as_of(self.log(), self.keys, version, self.value_columns)

    def changes(self, starting_version: int = 0) -> DataFrame:
        return changes_since(self.log(), starting_version)

    def history(self) -> DataFrame:
        return version_history(self.log())

    # What changes it.

    def load(self, batches: DataFrame, batch: str, numbers: Sequence[int], at: Column | None = None) -> None:
        """Apply the batches ``numbers`` in ascending order, in one pass over them and the table.

        Each batch becomes a version with its own number, or the next free one when
        later versions exist. Keys must be unique within a batch. A NULL in a
        required column fails the load; nothing of it is kept then.
        """
        last, given = self.latest_version(), {}
        for number in sorted(numbers):
            last = number if last is None else max(number, last + 1)
            given[number] = last
        if not given:
            return
        if self.definition is None:
            schema = StructType([StructField(f.name, f.dataType, f.name not in self.keys)
                                 for f in batches.select(*self.keys, *self.value_columns).schema])
            self.definition = define_table(self.spark, self.root, schema)
        version = F.col(batch)
        if any(n != v for n, v in given.items()):
            version = F.create_map(*[F.lit(int(x)) for pair in given.items() for x in pair])[version.cast("int")]
        rows = guard_not_null(batches.filter(F.col(batch).isin(list(given))), required_columns(self.definition))
        base = self.current() if self.versions() else None
        changes = replay_changes(rows.withColumn("_version", version), "_version", self.keys, self.value_columns, at, base)
        self._finish(changes, base, [(v, n, LOAD) for n, v in given.items()])

    def merge(self, batch: DataFrame, version: int, at: Column | str | None = None) -> None:
        """Merge one arriving batch as ``version``; a version that is there already stays as it is."""
        if version in self.loaded_batches():
            return
        numbered = batch.withColumn("_batch", F.lit(version))
        report = validate_batches(numbered, "_batch", self.keys, self.keys).first()
        if report and not report.accepted:
            raise ConstraintViolation("a key is missing, or more than one source row matches a target key")
        self.load(numbered, "_batch", [version], F.lit(at).cast("timestamp") if isinstance(at, str) else at)

    def withdrawal(self, batch: int) -> DataFrame:
        """What the table would look like without ``batch``: keys, action and values.

        Only keys that no later batch has set are affected. ``restore`` gives the
        values of the latest earlier batch; ``remove`` the values that leave the
        table, as no other batch has the key. Batches withdrawn before don't count.
        A batch that was never loaded, or is withdrawn already, gives no rows.
        """
        loaded = self.loaded_batches()
        gone = {r.batch for r in self.finished() if r.operation == WITHDRAW}
        version = loaded.get(batch) if batch not in gone else None
        counting = [v for b, v in loaded.items() if b not in gone] if version is not None else []
        values = F.struct(*self.value_columns)
        number = F.col("_commit_version")
        per_key = self.log(counting).filter(F.col("_change_type") != PRE).groupBy(*self.keys).agg(
            F.max(number).alias("newest"), F.max_by(values, number).alias("own"),
            F.max_by(values, F.when(number < F.lit(version), number)).alias("earlier"))
        return (per_key.filter(F.col("newest") == F.lit(version))
                .withColumn("v", F.coalesce("earlier", "own"))
                .select(*self.keys, F.when(F.col("earlier").isNull(), "remove").otherwise("restore").alias("action"),
                        *[F.col(f"v.{c}").alias(c) for c in self.value_columns]))

    def withdraw(self, batch: int) -> DataFrame:
        """Take a loaded batch back and store the corrected table as a new version.

        Returns what :meth:`withdrawal` found. Withdrawing a batch again changes nothing.
        """
        found = self.withdrawal(batch)
        if batch not in self.loaded_batches() or (batch, WITHDRAW) in {(r.batch, r.operation) for r in self.finished()}:
            return found
        version = self.latest_version() + 1
        path = f"{self.root}/withdrawn/v={version}"
        found.write.mode("overwrite").parquet(path)
        found = self.spark.read.parquet(path)
        before = self.current()
        now = F.struct(*[F.col(f"t.{c}").alias(c) for c in self.value_columns])
        then = F.struct(*[F.col(f"w.{c}").alias(c) for c in self.value_columns])
        kinds = F.when(F.col("w.action") == "remove", F.array(F.struct(now.alias("v"), F.lit(DELETE).alias("k")))) \
                 .otherwise(F.array(F.struct(now.alias("v"), F.lit(PRE).alias("k")), F.struct(then.alias("v"), F.lit(POST).alias("k"))))
        same_key = [F.col(f"w.{k}") == F.col(f"t.{k}") for k in self.keys]
        changes = found.alias("w").join(before.alias("t"), same_key) \
            .select(*[F.col(f"w.{k}").alias(k) for k in self.keys], F.explode(kinds).alias("x")) \
            .select(*self.keys, *[F.col(f"x.v.{c}").alias(c) for c in self.value_columns], F.col("x.k").alias("_change_type"),
                    F.lit(version).cast("long").alias("_commit_version"), F.current_timestamp().alias("_commit_timestamp"))
        self._finish(changes, before, [(version, batch, WITHDRAW)])
        return found

    def _finish(self, changes: DataFrame, base: DataFrame | None, versions: list[tuple[int, int, str]]) -> None:
        """Write the change rows, the table after them and, last, the list of finished versions."""
        (changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("_commit_version").parquet(self.log_path))
        numbers = [v for v, _, _ in versions]
        after = self.log(numbers)
        if base is not None:
            after = after.unionByName(base.select(*self.keys, *self.value_columns, F.lit(INSERT).alias("_change_type"),
                                                  F.lit(min(numbers) - 1).cast("long").alias("_commit_version")), allowMissingColumns=True)
        snapshot_as_of(after, self.keys, max(numbers), self.value_columns) \
            .write.mode("overwrite").parquet(self.state_path(max(numbers)))
        named = [Row(version=v, batch=b, operation=o) for v, b, o in versions]
        self.spark.createDataFrame(named, "version long, batch long, operation string").coalesce(1) \
            .write.mode("append").parquet(f"{self.root}/_versions")
        self._finished = [*self.finished(), *named]
