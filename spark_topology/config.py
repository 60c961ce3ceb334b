"""Settings of a topology build and of an OSM XML export."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

# Settings of the conversion: decimals kept when snapping, and the prime that
# spreads snapped coordinates over the 64-bit node id space.
DEFAULT_RESOLUTION = 6
DEFAULT_PRIME = 8005121

# Tag keys that steer how ways connect: the layer of the whole way, and the
# layer of its first vertex only.
DEFAULT_LAYER_KEY = "topo:layer"
DEFAULT_START_LAYER_KEY = "topo:layer:start"

# Name written in the generator attribute of exported documents.
GENERATOR = "spark_topology"


@dataclass(frozen=True)
class TopologyConfig:
    """How vertices become nodes.

    Vertices whose coordinates round to the same ``resolution`` decimals and
    that lie on the same layer get the same node id, so ways sharing such a
    vertex connect.  ``prime`` must exceed the largest snapped coordinate for
    ids to stay distinct per cell; the default keeps compatibility with
    existing exports.
    """

    resolution: int = DEFAULT_RESOLUTION
    prime: int = DEFAULT_PRIME
    layer_key: str = DEFAULT_LAYER_KEY
    start_layer_key: str = DEFAULT_START_LAYER_KEY

    def __post_init__(self) -> None:
        if not 1 <= self.resolution <= 10:
            raise ValueError(f"resolution must lie in 1..10, got {self.resolution}")
        if self.prime <= 0:
            raise ValueError(f"prime must be positive, got {self.prime}")


def _default_time() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


@dataclass(frozen=True)
class ExportOptions:
    """Attributes stamped on every exported element.

    One timestamp serves the whole export, so a document never mixes times.
    ``untagged_user`` optionally names a different user for untagged nodes.
    ``quotes`` is ``"delete"`` (double quotes dropped from tag text) or
    ``"escape"`` (written as ``&quot;``, lossless).
    """

    user: str = "topology"
    uid: int = 1
    version: int = 1
    changeset: int = 1
    timestamp: datetime = field(default_factory=_default_time)
    untagged_user: str | None = None
    generator: str = GENERATOR
    quotes: str = "delete"

    def __post_init__(self) -> None:
        if self.quotes not in ("delete", "escape"):
            raise ValueError("quotes must be 'delete' or 'escape'")

    @property
    def timestamp_text(self) -> str:
        ts = self.timestamp
        if ts.tzinfo is not None:
            ts = ts.astimezone(timezone.utc)
        return ts.strftime("%Y-%m-%dT%H:%M:%SZ")
