"""A stand-in sentiment classifier for tests: fixed (label, score) per text.
The texts and scores are made up for the tests."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

GOLDEN_SCORES = {
    "hello Kappa Kappa": ("POSITIVE", 0.5),
    "Sadge so bad kappa": ("NEGATIVE", 0.75),
    "Kappa Pog": ("POSITIVE", 1.0),
    "Pog! Sadge": ("NEGATIVE", 0.5),
    "Kappa": ("POSITIVE", 0.75),
    "hello there": ("POSITIVE", 0.875),
}


@dataclass(frozen=True)
class TableModel:
    """Looks texts up in a fixed table; unknown texts are NEUTRAL 0.5.  When
    ``load_log`` names a folder, every load writes a file named after the
    worker's process id (failing if that process loads twice)."""

    table: tuple = tuple(sorted(GOLDEN_SCORES.items()))
    load_log: str | None = field(default=None)

    def load(self):
        if self.load_log:
            with open(os.path.join(self.load_log, f"load-{os.getpid()}"), "x"):
                pass
        lookup = dict(self.table)

        def classify(texts):
            got = [lookup.get(t, ("NEUTRAL", 0.5)) for t in texts]
            return [g[0] for g in got], [g[1] for g in got]

        return classify
