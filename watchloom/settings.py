"""User-configurable settings and their defaults. Any setting can be overridden from a JSON file."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path
from typing import Any, Self

INPUT_FORMATS = ("auto", "json", "jsonl", "csv")


@dataclass(frozen=True)
class Comparison:
    """A predicate comparing a top-level ``field`` to a literal with ``==``, ``!=``, ``>``, ``>=``, ``<`` or ``<=``."""

    field: str
    operator: str
    value: Any


@dataclass(frozen=True)
class FilterSettings:
    """Filter criteria for raw records. An empty allow-list allows all values."""

    # The defaults keep requests to the three core services that are both slow and unsuccessful.
    input_format: str = "auto"
    required_fields: Sequence[str] = ("timestamp", "service", "message")
    severity_allow: Sequence[str] = ("INFO", "WARN", "ERROR")
    service_allow: Sequence[str] = (
        "auth-service",
        "payment-service",
        "inventory-service",
    )
    filter_rules: Sequence[Comparison] = (
        Comparison("response_time_ms", ">", 2000),
        Comparison("status_code", "!=", 200),
    )
    timestamp_field: str = "timestamp"

    def __post_init__(self) -> None:
        if self.input_format not in INPUT_FORMATS:
            raise ValueError(
                f"input_format must be one of {INPUT_FORMATS}, not {self.input_format!r}"
            )

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Self:
        """Parse filter settings, accepting ``drop_if_missing_fields`` as an alias for ``required_fields``."""
        config = dict(config)
        if "drop_if_missing_fields" in config:
            config["required_fields"] = [
                *config.get("required_fields", ()),
                *config.pop("drop_if_missing_fields"),
            ]
        if "filter_rules" in config:
            config["filter_rules"] = [
                Comparison(**rule) for rule in config["filter_rules"]
            ]
        return cls(**config)


# Maps each of the two built-in rule kinds to its descriptive condition aliases and the conditions they imply.
RULE_SHORTHANDS = {
    "sustained": (
        {"cpu_usage_threshold": "threshold", "duration_minutes": "duration_minutes"},
        {"metric": "cpu"},
    ),
    "failed_access": (
        {
            "failed_attempts_threshold": "threshold",
            "time_window_minutes": "window_minutes",
        },
        {},
    ),
}


@dataclass(frozen=True)
class Rule:
    """A detection rule. ``kind`` selects the check and ``conditions`` holds its parameters."""

    name: str
    kind: str
    conditions: Mapping[str, Any]
    alert: bool = True
    log_event: bool = True
    description: str = ""
    severity: str = "high"

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Self:
        """Parse a rule.

        ``alert`` and ``log_event`` may be nested under ``actions``. ``kind`` is optional when the condition names
        match an entry in :data:`RULE_SHORTHANDS`.
        """
        config = dict(config)
        actions = config.pop("actions", {})
        conditions = config.get("conditions", {})
        for kind, (aliases, implied) in RULE_SHORTHANDS.items():
            if "kind" not in config and conditions.keys() == aliases.keys():
                config |= {
                    "kind": kind,
                    "conditions": implied
                    | {aliases[name]: conditions[name] for name in conditions},
                }
        return cls(**config, **actions)


# Built-in rules: CPU above 85 for ten minutes, and more than five denied calls in ten minutes.
DEFAULT_RULES = (
    Rule(
        "high_cpu",
        "sustained",
        {"metric": "cpu", "threshold": 85, "duration_minutes": 10},
    ),
    Rule("failed_access", "failed_access", {"threshold": 5, "window_minutes": 10}),
)

# Candidate replacement for the rule with the same name. It is backtested on historical data and raises no alerts.
PROPOSED_RULE = Rule(
    "high_cpu", "sustained", {"metric": "cpu", "threshold": 90, "duration_minutes": 5}
)


@dataclass(frozen=True)
class DetectionSettings:
    """Window sizes and thresholds for the point anomaly detectors."""

    lookback: int = 30
    min_history: int = 10
    deviations: float = 3.0
    ewma_alpha: float = 0.3
    spike_factor: float = 2.0
    max_rise: float = 0.5
    fence_factor: float = 1.5
    limits: Mapping[str, float] = field(
        default_factory=lambda: {"cpu": 90.0, "memory": 85.0}
    )
    sustained_cpu: float = 90
    sustained_minutes: float = 5
    contamination: float = 0.03
    incident_gap_minutes: float = 5

    @property
    def incident_gap(self) -> timedelta:
        return timedelta(minutes=self.incident_gap_minutes)


@dataclass(frozen=True)
class VotingSettings:
    """Detector family weights (in percent) and the voting thresholds for confirming an anomaly."""

    ml: int = 40
    statistical: int = 35
    rule: int = 25
    min_votes: int = 2
    decisive_weight: int = 70

    @property
    def weights(self) -> dict[str, int]:
        """Weights keyed by detector family, in alphabetical order."""
        return {"ml": self.ml, "rule": self.rule, "statistical": self.statistical}


@dataclass(frozen=True)
class Route:
    """A destination for alerts of a given severity."""

    severity: str
    channel: str
    target: str


# Default alert routing for all services. Alerts with any other severity are only logged.
DEFAULT_ROUTES = (
    Route("critical", "pagerduty", "on-call"),
    Route("critical", "slack", "#critical-alerts"),
    Route("high", "slack", "#alerts"),
    Route("high", "jira", "ticket"),
    Route("medium", "slack", "#notifications"),
)


@dataclass(frozen=True)
class DeliverySettings:
    """Alert delivery settings: hourly rate limit per team and destination, retry policy and queue health thresholds.

    Retries use exponential backoff, starting at ``backoff_seconds`` and doubling after each subsequent failure.
    """

    alerts_per_hour: int = 3
    max_attempts: int = 5
    backoff_seconds: float = 30
    target_seconds: float = 5
    max_backlog: int = 100


@dataclass(frozen=True)
class StreamSettings:
    """Trigger, lateness and state retention settings for streaming jobs.

    Without ``trigger_seconds``, a job processes the available data and stops. ``lateness_minutes`` is the allowed
    lateness for streaming detection. By default, envelope deduplication and the join of incidents with failed calls
    keep state in tables and match rows regardless of arrival delay. With ``retention_hours``, they use Spark's state
    store and expire state after that period. The join then salts its key to distribute error bursts across
    ``join_salts`` tasks.
    """

    files_per_batch: int | None = None
    trigger_seconds: int | None = None
    lateness_minutes: float = 10
    retention_hours: float | None = None
    join_salts: int = 8

    @property
    def lateness(self) -> timedelta:
        return timedelta(minutes=self.lateness_minutes)

    @property
    def retention(self) -> timedelta | None:
        return (
            None
            if self.retention_hours is None
            else timedelta(hours=self.retention_hours)
        )


@dataclass(frozen=True)
class Settings:
    filter: FilterSettings = FilterSettings()
    rules: Sequence[Rule] = DEFAULT_RULES
    proposed_rule: Rule = PROPOSED_RULE
    detection: DetectionSettings = DetectionSettings()
    voting: VotingSettings = VotingSettings()
    routes: Sequence[Route] = DEFAULT_ROUTES
    delivery: DeliverySettings = DeliverySettings()
    stream: StreamSettings = StreamSettings()

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Self:
        """Parse settings from ``config``. Omitted sections and keys use their defaults; unknown ones raise an error."""
        parsers = {
            "filter": FilterSettings.from_dict,
            "rules": lambda rules: [Rule.from_dict(rule) for rule in rules],
            "proposed_rule": Rule.from_dict,
            "detection": lambda section: DetectionSettings(**section),
            "voting": lambda section: VotingSettings(**section),
            "routes": lambda routes: [Route(**route) for route in routes],
            "delivery": lambda section: DeliverySettings(**section),
            "stream": lambda section: StreamSettings(**section),
        }
        if unknown := sorted(config.keys() - parsers.keys()):
            raise ValueError(f"Unknown settings sections: {unknown}")
        return cls(**{name: parsers[name](section) for name, section in config.items()})

    @classmethod
    def load(cls, path: str | Path) -> Self:
        return cls.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))


DEFAULTS = Settings()
