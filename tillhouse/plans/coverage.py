"""Track which raw data has been processed into the warehouse's refined and final tables."""

import json
from dataclasses import asdict, dataclass
from datetime import date

from tillhouse.clock import today
from tillhouse.schemas import RAW_TABLES
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Coverage:
    """The `parts` of each raw table processed into the refined layer, up to the cut-off date `as_of`.

    `parts` is None if the layer was built from other data. `complete` is true once the final layer is also updated.
    """

    parts: dict[str, list[str]] | None
    as_of: str
    complete: bool = False

    @classmethod
    def of_raw_layer(cls, warehouse: Warehouse, as_of: date | None) -> "Coverage":
        return cls(
            {name: warehouse.raw(name).parts() for name in RAW_TABLES},
            (as_of or today()).isoformat(),
        )

    @classmethod
    def from_text(cls, text: str) -> "Coverage":
        return cls(**json.loads(text))

    def text(self) -> str:
        return json.dumps(asdict(self))


class CoverageLog:
    """An append-only log of coverage changes. The highest-numbered entry is the current state."""

    def __init__(self, warehouse: Warehouse):
        self._folder = warehouse.root / "ops/coverage"

    def position(self) -> int:
        return max(map(int, self._folder.children()), default=0)

    def latest(self) -> Coverage | None:
        position = self.position()
        return (
            Coverage.from_text((self._folder / str(position)).read_text())
            if position
            else None
        )

    def add(self, coverage: Coverage) -> None:
        (self._folder / str(self.position() + 1)).write_text_once(coverage.text())
