"""Customer fact history. Each incremental load reads only the facts for the customers in its batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.history import FACTS_SCHEMA, new_facts
from tillsight.operators.joins import Lookup, PartitionPlan
from tillsight.runtime import checkpoint
from tillsight.schema import INT, struct
from tillsight.sources.versioned import VersionedTable

BUCKETS = 4096
_BUCKET_EXPR = f"pmod(hash(customer_id), {BUCKETS})"


class CustomerHistory:
    """An append-only fact table, sorted by customer hash bucket during compaction."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sort_columns = ["bucket", "customer_id", "first_txn"]
        self.table = VersionedTable(
            spark, path, schema=struct(FACTS_SCHEMA, bucket=INT), sorted_by=sort_columns
        )

    def facts_of(self, lines: DataFrame, before: int) -> DataFrame:
        """Return facts prior to version ``before`` for the customers in ``lines``, scanning only their buckets."""
        customers = Lookup(
            lines.groupBy("customer_id").count(), "customer_id", matches="count"
        )
        (buckets,) = customers.table.agg(F.collect_set(F.expr(_BUCKET_EXPR))).first()
        bucket_filter = (
            "true"
            if len(buckets) == BUCKETS
            else f"bucket IN ({', '.join(map(str, buckets or [-1]))})"
        )
        candidates = self.table.read(before).where(bucket_filter).drop("bucket")
        # Recomputing a scan with a broadcast filter is cheaper than checkpointing it.
        if customers.is_small:
            return customers.attach(candidates, "first_txn")
        return checkpoint(
            customers.attach_packed(
                candidates, "first_txn", PartitionPlan.of(candidates, "customer_id")
            )
        )

    def extend(self, lines: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
        """Append the new facts from ``lines``, which must be clean and include line features.

        Return the appended facts and the prior facts for the customers in ``lines``.
        """
        prior_facts = self.facts_of(lines, version)
        self.table.add(
            new_facts(lines, prior_facts).withColumn("bucket", F.expr(_BUCKET_EXPR)),
            version,
        )
        return self.table.added_by(version).drop("bucket"), prior_facts
