"""Breadth-first crawling of linked documents.

The frontier, the visited set and the fetched documents are all tables. Documents are persisted as they
are fetched, so a restarted crawl replays its traversal from the store and only fetches what is missing.
"""

import math
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from carepanel.functions.sql import stable_id
from carepanel.operators.relational import (
    latest_per_key,
    bloom_prefilter,
    union_by_name,
    with_columns,
)
from carepanel.sources.deliveries import deliver, finish_deliveries
from carepanel.sources.remote import Fetch, fetch_texts
from carepanel.sources.tables import RawTables
from carepanel.workspace import materialise

FETCHES_PER_BATCH = 50_000

# Beyond this many levels, the visited set is compacted into one table so query plans don't grow with crawl depth.
_LOOSE_LEVELS = 8


class DocumentStore(NamedTuple):
    """A raw ``table`` that stores fetched documents, with its lookup ``key`` and ID column.

    Documents fetched before ``stale_before`` are refetched.
    """

    raw: RawTables
    table: str
    key: str
    id_column: str
    stale_before: datetime | None = None

    def documents(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest stored fetch for each requested key, if it has a body."""
        candidates_df = bloom_prefilter(self.raw.current(self.table), keys_df, self.key)
        latest_df = latest_per_key(
            candidates_df, [self.key], ["fetched_at", self.id_column]
        ).filter("body IS NOT NULL")
        return latest_df.join(keys_df.select(self.key), self.key, "left_semi")

    def fill(
        self, requests_df: DataFrame, fetch: Fetch, batch_size: int = FETCHES_PER_BATCH
    ) -> None:
        """Fetch the ``url`` of each requested key with no fresh document. An interruption loses at most one batch."""
        is_fresh = (
            f"fetched_at >= TIMESTAMP '{self.stale_before.isoformat()}'"
            if self.stale_before
            else "true"
        )
        missing_df = materialise(
            requests_df.join(
                self.documents(requests_df).filter(is_fresh), self.key, "left_anti"
            )
        )
        num_batches = math.ceil(missing_df.count() / batch_size)
        for batch_index in range(num_batches):
            results_df = materialise(
                fetch_texts(
                    missing_df.filter(
                        f"{stable_id(self.key)} % {num_batches} = {batch_index}"
                    ),
                    fetch,
                )
            )
            fetched_df = results_df.filter("problem IS NULL").withColumnRenamed(
                "file_id", self.id_column
            )
            deliver(
                self.raw,
                {
                    "failed_fetches": results_df.filter("problem IS NOT NULL"),
                    self.table: fetched_df,
                },
            )


def crawl(
    seeds_df: DataFrame,
    store: DocumentStore,
    extract_links: Callable[[DataFrame], DataFrame],
    fetch: Fetch,
    batch_size: int = FETCHES_PER_BATCH,
) -> DataFrame:
    """Fetch all documents reachable from the seeds into the store, and return each visited key with its minimum ``hops``.

    ``seeds_df`` has one row per key with its ``url``, and ``extract_links`` returns such rows for the documents' links.
    Each key is attempted once regardless of how many links reference it, so the crawl terminates on cycles.
    Failed fetches are recorded in the ``failed_fetches`` table and retried on the next run.
    """
    finish_deliveries(store.raw)
    hops = 0
    frontier_df = materialise(with_columns(seeds_df, hops="0"))
    visited_dfs = [frontier_df]
    while not frontier_df.isEmpty():
        store.fill(frontier_df, fetch, batch_size)
        hops = hops + 1
        links_df = materialise(extract_links(store.documents(frontier_df)))
        unvisited_df = links_df.join(
            bloom_prefilter(union_by_name(visited_dfs), links_df, store.key),
            store.key,
            "left_anti",
        )
        frontier_df = materialise(with_columns(unvisited_df, hops=str(hops)))
        visited_dfs = (
            [*visited_dfs, frontier_df]
            if len(visited_dfs) < _LOOSE_LEVELS
            else [materialise(union_by_name([*visited_dfs, frontier_df]))]
        )
    return union_by_name(visited_dfs)
