"""Stores for users who have ever paid and for the pending rows of users who have not."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from holdfast.operators.cleaning import filter_by_users, get_paid_users
from holdfast.plans.joins import skew_safe_join
from holdfast.stores.table import create_lookup_table


class PaidUserStore:
    """Records each paid user once, in the commit that contains their first paid event."""

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType([StructField("user_id", StringType())])
        self.table = create_lookup_table(spark, path, schema, by="user_id")

    def admit(self, commit_id: int, events: DataFrame) -> None:
        """Record the users whose first paid event is in the batch for `commit_id`."""
        if not self.table.has(commit_id):
            paid_users = get_paid_users(events)
            if self.table.existed_before(commit_id):
                paid_users = paid_users.join(
                    self.table.read_around(paid_users, commit_id),
                    "user_id",
                    "left_anti",
                )
            self.table.commit(commit_id, paid_users)

    def among(self, df: DataFrame, commit_id: int) -> DataFrame:
        """Return the users in `df` who had paid as of `commit_id`, and possibly other paid users."""
        return self.table.read_around(df, before=commit_id + 1)

    def still_unpaid(self, commit_id: int, df: DataFrame) -> DataFrame:
        """Return the rows whose user had not paid as of `commit_id`."""
        return skew_safe_join(df, self.among(df, commit_id), ["user_id"], "left_anti")


class PendingRowStore:
    """Buffers rows until their user first pays. Released rows are eventually evicted."""

    def __init__(self, payers: PaidUserStore, path: str, schema: StructType):
        self.payers = payers
        self.table = create_lookup_table(payers.table.spark, path, schema, by="user_id")

    def hold(self, commit_id: int, df: DataFrame) -> None:
        """Buffer the rows of unpaid users. Call after `PaidUserStore.admit` for `commit_id`."""
        if not self.table.has(commit_id):
            filter_unpaid = partial(self.payers.still_unpaid, commit_id)
            self.table.commit(commit_id, filter_unpaid(df), still_needed=filter_unpaid)

    def released(self, commit_id: int) -> DataFrame:
        """Return the buffered rows of users who first paid in `commit_id`."""
        new_paid_users = self.payers.table.read_commit(commit_id)
        return filter_by_users(
            self.table.read_around(new_paid_users, before=commit_id), new_paid_users
        )
