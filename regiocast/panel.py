"""The panel data model shared by all jobs: one row per entity and period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Panel:
    """The key columns of a panel.

    An entity has at most one row per period, or per sub-period if ``within`` is set. Series length
    is therefore bounded by the number of periods regardless of table size, so a window partitioned
    by entity cannot create a hot partition.
    """

    entity: Sequence[str]
    period: str
    within: Sequence[str] = ()

    @property
    def keys(self) -> list[str]:
        return [*self.entity, self.period, *self.within]
