"""Business rules for filtering rows and mapping them to reporting groups."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any


@dataclass(frozen=True)
class SplitRule:
    """Mapping from one combined marketing product to several catalog groups.

    A row at a listed location maps to that location's group; a row at any other location
    is counted in every group. All values must be normalized keys: stripped and upper-case.
    """

    bu: str
    product: str
    groups_by_location: Mapping[str, str]

    def __post_init__(self) -> None:
        if not self.groups_by_location:
            raise ValueError(f"the split of {self.product!r} names no groups")
        _require_normalized_keys(
            self.bu, self.product, *self.groups_by_location, *self.groups
        )

    @property
    def groups(self) -> list[str]:
        return sorted(set(self.groups_by_location.values()))


def _require_normalized_keys(*keys: str) -> None:
    for key in keys:
        if key != key.strip().upper():
            raise ValueError(
                f"{key!r} would never match: write it stripped and in upper case"
            )


# Maps the combined casework product of BU D200 to a group for each of its two locations.
CASEWORK_SPLIT = SplitRule(
    bu="D200",
    product="TOTAL CASEWORK",
    groups_by_location={"LOC1020": "ARTISAN CASEWORK", "LOC1080": "SYNTHESIS CASEWORK"},
)


@dataclass(frozen=True)
class Rules:
    """Business rules for reporting. Published reports use the defaults.

    Attributes:
        region: The geography to report on, in upper case.
        bu_aliases: Mapping from legacy BU names, as spelled in the catalog, to current codes.
        splits: Combined products that are split into groups by location.
        preferred_model: The upper-case model type that takes precedence over the recommended one.
        bu_order: BUs listed first in every layout; the rest are sorted by code.
        sheet_start_line: The first data line of a planning sheet (1-based).
        default_fiscal_year: The year used for sheet lines without a fiscal year tag.
        strip_region: Strip whitespace from the geography before matching it to the region.
        recode_marketing_bu: Also apply ``bu_aliases`` to the marketing forecast.
        one_alias_per_group: Count a combined product once per catalog row of a group,
            rather than once per SKU listed in that row.
        latest_run_only: Score the latest model run instead of the sum of all runs.
    """

    region: str = "AMERICAS"
    bu_aliases: Mapping[str, str] = field(default_factory=lambda: {"Division": "D200"})
    splits: tuple[SplitRule, ...] = (CASEWORK_SPLIT,)
    preferred_model: str = "BLEND"
    bu_order: tuple[str, ...] = ("D100", "D200", "D300")
    sheet_start_line: int = 6
    default_fiscal_year: int = 2026
    strip_region: bool = False
    recode_marketing_bu: bool = False
    one_alias_per_group: bool = False
    latest_run_only: bool = False

    def __post_init__(self) -> None:
        _require_normalized_keys(self.region, self.preferred_model)
        if self.sheet_start_line < 1:
            raise ValueError(
                f"sheet lines count from 1, got start line {self.sheet_start_line}"
            )
        if len({(split.bu, split.product) for split in self.splits}) < len(self.splits):
            raise ValueError("a product can have only one split rule per BU")

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> Rules:
        """Build rules from a parsed JSON document, using defaults for omitted settings."""
        kwargs = dict(settings)
        if "splits" in kwargs:
            kwargs["splits"] = tuple(SplitRule(**split) for split in kwargs["splits"])
        if "bu_order" in kwargs:
            kwargs["bu_order"] = tuple(kwargs["bu_order"])
        return cls(**kwargs)


DEFAULT_RULES = Rules()
