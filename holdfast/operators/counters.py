"""Define the per-page and per-status count columns of the session table."""

import hashlib
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
)

from holdfast.plans.sizing import collect_bounded
from holdfast.schema import CANCEL_PAGE, CONFIRMATION_PAGE, KNOWN_PAGES, KNOWN_STATUSES

# Spark's limit on distinct pivot values. Increase it to allow more count columns.
PIVOT_LIMIT_SETTING = "spark.sql.pivotMaxValues"

# The map column that holds each session's sparse counts until `Counters.unpack` expands it.
PACKED_COUNTS = "packed_counts"


def page_column_name(page: str | None) -> str:
    """Return the count column name for a page, e.g. `page_thumbs_up` for 'Thumbs Up'.

    Unknown pages are suffixed with a hash of their exact text, so 'Home ' never collides with
    'Home' and a name never depends on which other pages occur.
    """
    if page is None:
        return "page_null"
    name = "_".join(["page", *re.findall("[a-z0-9]+", page.lower())])
    if page in KNOWN_PAGES:
        return name
    return f"{name}_{hashlib.sha256(page.encode()).hexdigest()[:8]}"


def status_column_name(status: int | None) -> str:
    return (
        "status_null" if status is None else f"status_{status}".replace("-", "minus_")
    )


@dataclass(frozen=True)
class Counters:
    """Mappings from count column name to the page or status it counts. None counts null values."""

    pages: Mapping[str, str | None] = field(default_factory=dict)
    statuses: Mapping[str, int | None] = field(default_factory=dict)

    @classmethod
    def of(
        cls, pages: Iterable[str | None] = (), statuses: Iterable[int | None] = ()
    ) -> "Counters":
        return cls(
            {page_column_name(p): p for p in pages},
            {status_column_name(s): s for s in statuses},
        )

    @classmethod
    def discover(cls, events: DataFrame) -> "Counters":
        """Create a counter per distinct page and status, sorted ascending with nulls first."""
        limit = int(events.sparkSession.conf.get(PIVOT_LIMIT_SETTING))

        def collect_distinct(column: str) -> list:
            description = (
                f"values of {column}; raise {PIVOT_LIMIT_SETTING} to give each a column"
            )
            distinct_df = events.select(column).distinct().orderBy(column)
            return [
                value for (value,) in collect_bounded(distinct_df, limit, description)
            ]

        return cls.of(collect_distinct("page"), collect_distinct("status"))

    @property
    def columns(self) -> list[str]:
        return [*self.pages, *self.statuses]

    def without_label_proxies(self) -> "Counters":
        """Exclude the page that starts a cancellation, to prevent label leakage."""
        pages = {name: page for name, page in self.pages.items() if page != CANCEL_PAGE}
        return Counters(pages, self.statuses)

    def with_label(self) -> "Counters":
        """Add the confirmation page counter used for labels, even if the page never occurs."""
        return Counters(
            {**self.pages, CONFIRMATION_COUNT_COLUMN: CONFIRMATION_PAGE}, self.statuses
        )

    def number_pages(self, events: DataFrame) -> DataFrame:
        """Add `page_number` for `counts`, so page strings are matched once, not once per column."""
        pages = lit(list(self.pages.values())).cast("array<string>")
        return events.withColumn("page_number", array_position(pages, col("page")))

    def counts(self) -> list[Column]:
        """Return the aggregate expressions for the count columns."""
        predicates = {}
        for page_number, (name, page) in enumerate(self.pages.items(), start=1):
            predicates[name] = (
                "page IS NULL" if page is None else f"page_number = {page_number}"
            )
        for name, status in self.statuses.items():
            predicates[name] = (
                "status IS NULL" if status is None else f"status = {status}"
            )
        return [
            expr(f"count_if({predicate}) AS {name}")
            for name, predicate in predicates.items()
        ]

    def unpack(self, sessions: DataFrame) -> DataFrame:
        """Replace the `PACKED_COUNTS` map with individual count columns."""
        count_exprs = [
            f"coalesce({PACKED_COUNTS}['{_packed_key(column, value)}'], 0) AS {name}"
            for column, counters in (("page", self.pages), ("status", self.statuses))
            for name, value in counters.items()
        ]
        return sessions.selectExpr(f"* EXCEPT ({PACKED_COUNTS})", *count_exprs)


def pack_counts(action_counts: DataFrame) -> DataFrame:
    """Aggregate `actions` by page and by status into one `PACKED_COUNTS` map per session.

    The cost scales with the distinct values in each session, not the cardinality of the full log.
    """
    keys = [
        expr(f"concat_ws(':', '{name}', hex(string({name})))")
        for name in ("page", "status")
    ]
    return (
        action_counts.select(
            "session_id", "actions", explode(array(*keys)).alias("key")
        )
        .groupBy("session_id", "key")
        .agg(F.sum("actions").alias("actions"))
        .groupBy("session_id")
        .agg(
            map_from_entries(collect_list(struct("key", "actions"))).alias(
                PACKED_COUNTS
            )
        )
    )


def _packed_key(column: str, value: str | int | None) -> str:
    return column if value is None else f"{column}:{str(value).encode().hex().upper()}"


NO_COUNTERS = Counters()
LABEL_COUNTERS = Counters.of([CONFIRMATION_PAGE])
FEATURE_COUNTERS = Counters.of(KNOWN_PAGES, KNOWN_STATUSES).without_label_proxies()

# The count column that churn labels are derived from.
CONFIRMATION_COUNT_COLUMN = page_column_name(CONFIRMATION_PAGE)
