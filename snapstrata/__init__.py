"""Build medallion-architecture tables from full snapshots on plain Apache Spark."""

from snapstrata.entity import Detect, Entity, Kind, YearPartition
from snapstrata.plans.flow import EntityFlow
from snapstrata.plans.lake import Lake
from snapstrata.session import build_session
from snapstrata.sources.snapshots import Delivery

__all__ = [
    "Delivery",
    "Detect",
    "Entity",
    "EntityFlow",
    "Kind",
    "Lake",
    "YearPartition",
    "build_session",
]
