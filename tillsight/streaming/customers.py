"""Streaming jobs that consume invoice lines.

Customer history is kept in a fact table rather than as one value in the state store: late lines are never
dropped, so the history of a large account is unbounded, and a table distributes it across many tasks.
Each batch reads only its own customers' hash buckets, once, and appends the new facts.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.cleaning import clean_lines
from tillsight.operators.features import add_line_features, features_from_facts
from tillsight.operators.history import add_running_features
from tillsight.operators.model import Model
from tillsight.schema import CUSTOMERS, DOUBLE, FLAG, INVOICE_LINES, LONG, struct
from tillsight.sources.customer_history import CustomerHistory
from tillsight.sources.model_store import ARTIFACTS_WITHOUT_PERSONAS
from tillsight.streaming.job import ForeachBatchJob


class _HistoryJob(ForeachBatchJob):
    """Appends each batch to the customer history and writes the derived rows for the batch's customers."""

    input_schema = INVOICE_LINES

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.history = CustomerHistory(
            spark, self.workspace.table_path(f"{self.name}_history")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return add_line_features(clean_lines(stream)).drop("description")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(
            self.outcome(batch_df, *self.history.extend(batch_df, batch_id)), batch_id
        )

    @abstractmethod
    def outcome(
        self, lines: DataFrame, new_facts: DataFrame, prior_facts: DataFrame
    ) -> DataFrame:
        """Compute the output rows from a batch's lines, their new facts and their customers' prior facts."""


class CustomerFeaturesJob(_HistoryJob):
    """Keeps ``customer_features`` equal to a batch computation over all lines so far, regardless of arrival order."""

    name = "customer_features"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.table = self.workspace.versioned(
            "customer_features", ["customer_id"], CUSTOMERS
        )

    def outcome(
        self, lines: DataFrame, new_facts: DataFrame, prior_facts: DataFrame
    ) -> DataFrame:
        return features_from_facts(prior_facts.union(new_facts)).drop("lines")


class LineScoringJob(_HistoryJob):
    """Scores each line with its customer's features as of arrival, and appends the result to ``line_verdicts``.

    Arrival order is by batch, then by ``txn_id`` within a batch. Predictions are never updated.
    """

    name = "line_scoring"
    model_pieces = ARTIFACTS_WITHOUT_PERSONAS

    def __init__(self, spark: SparkSession, output: str, model: Model) -> None:
        super().__init__(spark, output)
        self.model = model
        schema = struct(
            struct(txn_id=LONG),
            CUSTOMERS,
            assigned_cluster=LONG,
            is_anomaly=FLAG,
            anomaly_score=DOUBLE,
        )
        self.table = self.workspace.versioned("line_verdicts", schema=schema)

    def outcome(
        self, lines: DataFrame, new_facts: DataFrame, prior_facts: DataFrame
    ) -> DataFrame:
        features = add_running_features(lines, new_facts, prior_facts)
        return self.model.predict(features, "txn_id", *CUSTOMERS.names).drop(
            "profile_meaning"
        )
