"""Skew-tolerant many-to-one joins and partitioning by key."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tillsight.functions.sql_text import quoted
from tillsight.operators.parcels import (
    MAX_PARTITIONS,
    PARTITION_COLUMN,
    apply_to_partitions,
    pack,
)
from tillsight.runtime import checkpoint_with_metrics
from tillsight.session import Limits

MAX_HOT_KEYS = 50_000


class Lookup:
    """A checkpointed lookup table with one row per key and known size, for joining to a much larger table.

    A small lookup is broadcast to avoid shuffling the large side. A large lookup uses a salted
    join: the rows of a hot key are spread over as many salts as needed, and its lookup row is
    replicated for each salt. A key is hot only if it holds more than 1 / ``MAX_HOT_KEYS`` of all rows,
    which bounds the size of the broadcast list of hot keys.

    Args:
        matches: name of the column holding each key's row count in the large table.
    """

    def __init__(self, table: DataFrame, *keys: str, matches: str) -> None:
        self.keys = list(keys)
        self.matches = matches
        self.limits = Limits.of(table.sparkSession)
        self.table, metrics = checkpoint_with_metrics(
            table,
            rows=F.count("*"),
            bytes=F.expr(f"sum({_row_size_sql(table.schema)})"),
            matches=F.sum(matches),
        )
        self.rows = metrics["rows"]
        self.bytes = metrics["bytes"] or 0
        self.total_matches = metrics["matches"] or 0

    @property
    def is_small(self) -> bool:
        return self.bytes <= self.limits.broadcast_bytes

    def attach(self, df: DataFrame, row_id: str, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup, appending all lookup columns except ``matches``.

        Unmatched rows are dropped by default; ``how="left"`` keeps them with null lookup columns.
        ``row_id`` should have high cardinality. It determines the salt, so task retries partition rows identically.
        """
        keys = self.keys
        columns = df.columns + [
            name for name in self.table.columns if name not in (*keys, self.matches)
        ]
        if self.is_small:
            return df.join(
                F.broadcast(self.table.drop(self.matches)), keys, how
            ).select(*columns)

        rows_per_salt = max(self.limits.group_rows, self.total_matches / MAX_HOT_KEYS)
        num_salts = F.greatest(F.ceil(F.col(self.matches) / rows_per_salt), F.lit(1))
        lookup = self.table.withColumn("_salts", num_salts).drop(self.matches)
        hot_keys = lookup.where("_salts > 1").select(*keys, "_salts")
        # Mix the key hash into the salt and use it as the first join key, so the sort skips most key comparisons.
        key_hash = F.xxhash64(*keys)
        row_salt = F.pmod(F.xxhash64(row_id), F.coalesce("_salts", F.lit(1)))
        salted = df.join(F.broadcast(hot_keys), keys, "left").withColumn(
            "_salt", key_hash.bitwiseXOR(row_salt)
        )
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        ).drop("_salts")
        replicated = replicated.withColumn("_salt", key_hash.bitwiseXOR(F.col("_salt")))
        return salted.join(replicated.hint("merge"), ["_salt", *keys], how).select(
            *columns
        )

    def attach_packed(
        self, df: DataFrame, row_id: str, plan: PartitionPlan | None = None
    ) -> DataFrame:
        """Run a single-key inner :meth:`attach` for wide rows, shuffling unsorted Arrow payloads when worthwhile.

        Args:
            plan: partition plan for ``df``; required if ``matches`` does not hold its row counts.
        """
        joined = self.attach(df, row_id)
        plan = plan or PartitionPlan(self)
        if self.is_small or not plan.is_worth_packing:
            return joined
        (key,) = self.keys

        def join_partition(left: pa.Table, lookup: pa.Table) -> pa.Table:
            match_idx = pc.index_in(left[key], lookup[key], skip_nulls=True)
            for name in lookup.drop_columns(key).column_names:
                left = left.append_column(name, lookup[name].take(match_idx))
            return left.filter(match_idx.is_valid()) if match_idx.null_count else left

        join_inputs = plan.assign(df, row_id), plan.repeat(
            self.table.drop(self.matches)
        )
        return apply_to_partitions(
            plan.count, join_partition, joined.schema, *map(pack, join_inputs)
        )


class PartitionPlan:
    """A plan for splitting rows into ``count`` roughly task-sized partitions, based on a lookup of per-key row counts.

    Rows with the same key are co-located, except for hot keys, which are salted across several partitions.
    """

    def __init__(self, key_counts: Lookup) -> None:
        self.keys = key_counts.keys
        self.count = max(
            1, math.ceil(key_counts.total_matches / key_counts.limits.group_rows)
        )
        self.is_worth_packing = 1 < self.count <= MAX_PARTITIONS
        num_salts = F.ceil(
            F.col(key_counts.matches) / key_counts.limits.group_rows
        ).alias("_salts")
        self.hot_keys = key_counts.table.select(*self.keys, num_salts).where(
            "_salts > 1"
        )

    @classmethod
    def of(cls, df: DataFrame, key: str) -> PartitionPlan:
        """Build a plan from the row count per ``key``, reading only that column."""
        return cls(Lookup(df.groupBy(key).count(), key, matches="count"))

    def assign(self, df: DataFrame, *salt_columns: str) -> DataFrame:
        """Add ``PARTITION_COLUMN``. Rows of a hot key stay co-located if their ``salt_columns`` are equal."""
        with_salt_counts = df.join(F.broadcast(self.hot_keys), self.keys, "left")
        return self._placed(
            with_salt_counts.withColumn(
                "_salt", F.pmod(F.xxhash64(*salt_columns), "_salts")
            )
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every partition of its key, adding ``PARTITION_COLUMN``."""
        with_salt_counts = df.join(F.broadcast(self.hot_keys), self.keys, "left")
        return self._placed(
            with_salt_counts.withColumn(
                "_salt", F.expr("explode_outer(sequence(0, _salts - 1))")
            )
        )

    def _placed(self, salted: DataFrame) -> DataFrame:
        partition_id = F.pmod(
            F.hash(*self.keys).cast("long") + F.coalesce("_salt", F.lit(0)),
            F.lit(self.count),
        )
        return salted.withColumn(PARTITION_COLUMN, partition_id.cast("int")).drop(
            "_salt", "_salts"
        )


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL that estimates row size in bytes. Supports scalars, strings, numeric arrays and structs of those."""
    terms = [str(8 * (1 + len(schema)))]
    for field in schema:
        name = prefix + quoted(field.name)
        if isinstance(field.dataType, StringType):
            terms.append(f"ifnull(octet_length({name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            terms.append(f"ifnull(16 + 8 * array_size({name}), 0)")
        elif isinstance(field.dataType, StructType):
            terms.append(_row_size_sql(field.dataType, f"{name}."))
    return " + ".join(terms)
