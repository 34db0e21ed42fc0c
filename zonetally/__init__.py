"""Allocate population estimates from census blocks to planning zones."""

from zonetally.geography import GEOGRAPHIES, CentroidRule, Geography, InputError, Run
from zonetally.operators.allocation import (
    AllocationInputs,
    Reviews,
    allocate,
    allocate_years,
    published_columns,
)
from zonetally.operators.tagging import Atlas, Layer
from zonetally.plans.allocation import run_allocation
from zonetally.plans.inputs import load_inputs
from zonetally.plans.located import Region, take_located_picks
from zonetally.plans.overlays import stage_lots
from zonetally.plans.sittings import ReviewedRun, Stop
from zonetally.runtime import build_session
from zonetally.sources.inventory import Inventory
from zonetally.sources.projects import Publication

__all__ = [
    "GEOGRAPHIES",
    "AllocationInputs",
    "Atlas",
    "CentroidRule",
    "Geography",
    "InputError",
    "Inventory",
    "Layer",
    "Publication",
    "Region",
    "ReviewedRun",
    "Reviews",
    "Run",
    "Stop",
    "allocate",
    "allocate_years",
    "build_session",
    "load_inputs",
    "published_columns",
    "run_allocation",
    "stage_lots",
    "take_located_picks",
]
