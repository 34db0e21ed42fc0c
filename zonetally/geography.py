"""Allocation settings: zones, rules, project and year."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

NOT_AVAILABLE = "Not Available"


class InputError(ValueError):
    """Invalid input tables or settings. Raised before anything is written."""


class CentroidRule(Enum):
    """Rule for matching a block's centroid to one of its pieces when none of them has housing units."""

    ZONE = "the piece in the centroid's zone, whatever its county"
    COUNTY_AND_ZONE = "the piece in the centroid's county and zone; 'Not Available' finds an unlabelled piece"
    ALL_LABELS = (
        "the piece with all of the centroid's labels, after taking over those it lacks"
    )


@dataclass(frozen=True)
class Geography:
    """Configuration for splitting blocks into zones.

    ``county``, ``zone`` and ``zone2`` name the label columns of the parcels and centroid lookups.
    A ``scoped`` geography covers only the blocks of an area of interest (AOI). With
    ``fills_missing``, results show a missing label as 'Not Available'. With ``null_ratio_to_zero``,
    a piece whose centroid test is inconclusive gets a ratio of 0 instead of null.
    """

    mode: int
    name: str
    centroid_rule: CentroidRule
    zone: str
    zone2: str | None = None
    county: str = "cntyname"
    scoped: bool = False
    fills_missing: bool = True
    null_ratio_to_zero: bool = False

    @property
    def label_sources(self) -> dict[str, str]:
        """Mapping from each standard label name to its source column."""
        sources = {"county": self.county, "zone": self.zone, "zone2": self.zone2}
        return {label: source for label, source in sources.items() if source}

    @property
    def labels(self) -> list[str]:
        """The raw, nullable label columns of an allocation."""
        return list(self.label_sources)

    @property
    def keys(self) -> list[str]:
        """The label key columns used in results and in group-quarters picks."""
        return [f"{label}_key" for label in self.labels]

    def with_columns(
        self,
        county: str | None = None,
        zone: str | None = None,
        zone2: str | None = None,
    ) -> Geography:
        """Return a copy with the given label columns overridden."""
        if zone2 and not self.zone2:
            raise InputError(f"mode {self.mode} ({self.name}) has no second zone")
        return replace(
            self,
            county=county or self.county,
            zone=zone or self.zone,
            zone2=zone2 or self.zone2,
        )


JURISDICTIONS = Geography(
    1, "jurisdictions", CentroidRule.ZONE, "juris", fills_missing=False
)
ANNEXATIONS = Geography(2, "annexations", CentroidRule.ZONE, "anxcity", scoped=True)
GROWTH_AREA_CHANGE = Geography(
    3, "growth_area", CentroidRule.ZONE, "add_remove", scoped=True
)
RURAL_CITY_ANNEXATIONS = Geography(
    4, "rural_city", CentroidRule.ALL_LABELS, "code", "cityid", scoped=True
)
PARTIAL_AOI = Geography(
    5, "partial_aoi", CentroidRule.COUNTY_AND_ZONE, "code", scoped=True
)
CROSSED_ZONES = Geography(6, "crossed_zones", CentroidRule.ALL_LABELS, "code", "cityid")

GEOGRAPHIES = {
    geography.mode: geography
    for geography in (
        JURISDICTIONS,
        ANNEXATIONS,
        GROWTH_AREA_CHANGE,
        RURAL_CITY_ANNEXATIONS,
        PARTIAL_AOI,
        CROSSED_ZONES,
    )
}

# Default years for the built-in jobs.
CENSUS_YEAR = 2010
LATEST_YEAR = 2017
NEXT_CENSUS_YEAR = 2020


@dataclass(frozen=True)
class Run:
    """An allocation run for one geography and estimate year, published under a project name."""

    project: str
    geography: Geography
    year: int
