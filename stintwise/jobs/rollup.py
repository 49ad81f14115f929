"""Incrementally maintain aggregate tables, updating only the totals affected by changed games."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stintwise.functions.aggregates import sum_columns
from stintwise.operators.stacking import union_by_name
from stintwise.sources.game_set import GameSet
from stintwise.sources.scratch import checkpointed
from stintwise.sources.store import Store
from stintwise.sources.table import TableSpec


@dataclass(frozen=True)
class Rollup:
    """An aggregate table of ``totals``, backed by an append-only ``ledger`` of per-game deltas.

    Each total counts its contributing ``games`` and sums their ``additive`` columns. ``derive``
    adds the derived columns of the totals table.
    """

    ledger: TableSpec
    totals: TableSpec
    additive: tuple[str, ...]
    derive: Callable[[DataFrame], DataFrame] = lambda totals_df: totals_df

    def refresh(
        self, store: Store, games: GameSet | None, contributions_df: DataFrame
    ) -> None:
        """Replace the contributions of ``games`` (all if None) and update the affected totals.

        Only the delta against the ledger's existing entries is appended, so this is idempotent.
        """
        ledger = store.table(self.ledger)
        reversals_df = ledger.read(games).withColumns(
            {name: -col(name) for name in self._amounts}
        )
        key_columns = [
            name for name in self.ledger.schema.names if name not in self._amounts
        ]
        ledger.append(
            self._net(
                union_by_name(
                    contributions_df.withColumn("games", lit(1)), reversals_df
                ),
                key_columns,
            )
        )
        self._catch_up(store)

    def _catch_up(self, store: Store) -> None:
        """Apply pending ledger entries to the totals, including any from an interrupted run."""
        ledger = store.table(self.ledger)
        totals = store.table(self.totals)
        delta_df = checkpointed(
            self._net(ledger.added_after(totals.reflects), self.totals.key)
        )
        affected_buckets = totals.buckets_of(delta_df)
        updated_df = self._net(
            union_by_name(totals.read_buckets(affected_buckets), delta_df),
            self.totals.key,
        )
        totals.rewrite(
            affected_buckets, self.derive(updated_df), reflects=ledger.version
        )

    def _net(self, entries_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        summed_df = entries_df.groupBy(*key_columns).agg(*sum_columns(*self._amounts))
        return summed_df.where(" OR ".join(f"{name} != 0" for name in self._amounts))

    @property
    def _amounts(self) -> tuple[str, ...]:
        return "games", *self.additive
