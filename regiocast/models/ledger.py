"""Cache of completed fits, so that an interrupted model search can resume.

A store has one ``fits/<digest>`` folder per combination of rows, features, label and folds. Fits
that complete together are written to one JSON file. The folder is append-only and file names are
unique, so several runs can work on the same search concurrently.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from regiocast.models.candidates import Candidate
from regiocast.models.examples import LabelledDataset
from regiocast.models.trials import FoldScore, FitKey, MetricScores
from regiocast.sources.files import Location
from regiocast.sources.store import RunStore

logger = logging.getLogger(__name__)


class FitRecord(NamedTuple):
    """A fit's metric scores and the note of the run that produced it."""

    marks: MetricScores
    note: str


@dataclass(frozen=True)
class FitCache:
    """Cached fits for one dataset. Read-only if saving is disabled on the store."""

    store: RunStore
    folder: Location

    @classmethod
    def of(cls, store: RunStore, dataset: LabelledDataset) -> FitCache:
        return cls(store, store.folder("fits") / dataset.training.digest())

    def finished(
        self, grid: Sequence[Candidate], metrics: Sequence[str] = ()
    ) -> dict[FitKey, FitRecord]:
        """Return the earliest cached fit per candidate and fold that has all ``metrics``."""
        by_identity = {candidate.identity: candidate for candidate in grid}
        records = {}
        for entry in self._entries():
            for fit in entry["fits"]:
                if fit["candidate"] in by_identity and set(metrics) <= set(
                    fit["marks"]
                ):
                    scores = {
                        metric: FoldScore(*values)
                        for metric, values in fit["marks"].items()
                    }
                    key = by_identity[fit["candidate"]], fit["fold"]
                    records.setdefault(key, FitRecord(scores, entry["note"]))
        return records

    def record(self, results: Mapping[FitKey, MetricScores]) -> None:
        """Write newly completed fits to the cache."""
        if not self.store.saving:
            return
        fits = [
            {"candidate": candidate.identity, "fold": fold, "marks": scores}
            for (candidate, fold), scores in results.items()
        ]
        filename = f"{self.store.clock():%Y%m%d%H%M%S%f}-{uuid.uuid4().hex}.json"
        (self.folder / filename).write_text(
            json.dumps({"note": self.store.note, "fits": fits})
        )

    def _entries(self) -> Iterator[dict]:
        for file in self.folder.children():
            try:
                yield json.loads(file.read_text())
            except (ValueError, OSError):
                logger.warning(
                    "%s is only half written; its fits count as missing", file.path
                )
