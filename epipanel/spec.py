"""Study configuration: source feeds, column names and valid ranges."""

import json
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Feed:
    """An indicator feed and its column names in the joined panel."""

    code: str
    measure: str
    suffix: str

    @property
    def bounds(self) -> tuple[str, str]:
        """The lower and upper bound columns of the measure's uncertainty interval."""
        return f"Low{self.suffix}", f"High{self.suffix}"


@dataclass(frozen=True)
class PanelSpec:
    """Configuration for a panel of a target and a feature, with one row per entity and period.

    Attributes:
        target_feed: The feed for the target (dependent) variable.
        feature_feed: The feed for the feature (explanatory) variable.
        lag_prefix: The prefix for lag column names.
        entity: The column that identifies a record's location.
        period: The integer column that identifies a record's time period.
        region: The column that identifies an entity's parent region.
        population: The population code to filter the feeds on; defaults to both sexes combined.
        lags: The row offset of each lag of the feature.
        percent_range: The inclusive range of valid measure values.
        period_range: The inclusive range of valid periods.
        min_trend_points: The minimum number of values required to fit a trend line.
    """

    target_feed: Feed
    feature_feed: Feed
    lag_prefix: str
    entity: str = "country_code"
    period: str = "year"
    region: str = "ParentLocation"
    population: str = "SEX_BTSX"
    lags: tuple[int, ...] = (1, 2, 3)
    percent_range: tuple[float, float] = (0, 100)
    period_range: tuple[int, int] = (1975, 2024)
    min_trend_points: int = 5

    @classmethod
    def from_json(cls, text: str) -> "PanelSpec":
        """Parse a spec from a JSON object keyed by field name, with feeds as nested objects."""
        fields = json.loads(text)
        feeds = {name: Feed(**fields[name]) for name in ("target_feed", "feature_feed")}
        tuple_fields = {
            name: tuple(value)
            for name, value in fields.items()
            if isinstance(value, list)
        }
        return cls(**fields | feeds | tuple_fields)

    @property
    def feeds(self) -> tuple[Feed, Feed]:
        return self.target_feed, self.feature_feed

    @property
    def feed_codes(self) -> list[str]:
        return [feed.code for feed in self.feeds]

    @property
    def target(self) -> str:
        return self.target_feed.measure

    @property
    def feature(self) -> str:
        return self.feature_feed.measure

    @property
    def keys(self) -> list[str]:
        return [self.entity, self.period]

    @property
    def measures(self) -> list[str]:
        return [self.target, self.feature]

    @property
    def core(self) -> list[str]:
        return [*self.keys, *self.measures]

    @property
    def bounds(self) -> list[str]:
        return [name for feed in self.feeds for name in feed.bounds]

    @property
    def record_ids(self) -> list[str]:
        return [f"Id{feed.suffix}" for feed in self.feeds]

    @property
    def lag_columns(self) -> dict[str, int]:
        """A mapping from each lag column name to its row offset."""
        return {f"{self.lag_prefix}{lag}y": lag for lag in self.lags}

    @property
    def predictors(self) -> list[str]:
        """The model's unscaled input columns: the feature followed by its lags."""
        return [self.feature, *self.lag_columns]

    def with_lag_depth(self, depth: int) -> "PanelSpec":
        """Return a copy of this spec with lags 1 through ``depth``."""
        return replace(self, lags=tuple(range(1, depth + 1)))


# The default study, using the feeds' indicator codes for diabetes and obesity prevalence.
DIABETES_OBESITY = PanelSpec(
    target_feed=Feed(code="NCD_GLUC_04", measure="target_diabetes", suffix="_diabetes"),
    feature_feed=Feed(code="NCD_BMI_30A", measure="feature_obesity", suffix="_obesity"),
    lag_prefix="obesity_lag_",
)
