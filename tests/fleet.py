"""Edge-case test data for a small fleet of services. All data is synthetic, including the malformed payloads.

Timestamps fall on whole minutes, occasionally offset by a microsecond, so ties and boundary values are common. The data
is skewed: one service has a third of the rows. Every nullable column contains nulls, and event rows are redelivered.
"""

import base64
import json
import math
import random
from datetime import date, datetime, timedelta

from tests.support import at

SERVICE_NAMES = [
    "hub",
    "hub",
    "hub",
    "hub",
    "api",
    "auth",
    "db",
    "cache",
    "",
    "Ünï/=%",
    "unlisted",
    "edge",
]
ANOMALY_TYPES = ["cpu_spike", "slow_calls", "unknown"]
WORDS = (
    "cpu memory heap lock pool queue retry timeout disk swap node cache Lock".split()
)
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -1.0, 0.0]

CALLEES = {
    "edge": ["api", "hub", None, "api"],
    "api": ["auth", "hub", "api"],
    "auth": ["db", "hub"],
    "db": ["cache"],
    "cache": ["auth", "ghost"],
    "hub": ["db"],
    "": [None],
    "Ünï/=%": None,
}


class Dice(random.Random):
    def maybe(self, value: object, null_probability: float = 0.06) -> object:
        return None if self.random() < null_probability else value

    def pick(self, *values: object) -> object:
        return self.maybe(self.choice(values))

    def time(self) -> datetime:
        """Return a timestamp on one of three days, within four hours after midnight or near the start of business."""
        minutes = self.choice([0, 0, 0, 1440, 1440 + 480, 2880]) + self.randrange(
            240 if self.random() < 0.3 else 70
        )
        return at(minutes, microseconds=self.choice([0] * 8 + [1, -1]))

    def measure(self, value: float) -> float | None:
        return (
            self.choice(EDGE_CASE_NUMBERS) if self.random() < 0.04 else round(value, 1)
        )

    def arrival(self, ts: datetime) -> datetime:
        return ts + timedelta(minutes=self.choice([0] * 12 + [-2, 3, 10, 11, 1500]))

    def vector(self) -> list[float] | None:
        values = [float(self.randint(-2, 2)) for _ in range(32)]
        return self.pick(
            *[values] * 9,
            [1.0] * 32,
            [3.0] * 32,
            [0.0] * 32,
            values[:5],
            [None, *values[1:]],
            [math.nan] * 32,
        )

    def redelivered(self, rows: list[dict], id_column: str) -> list[dict]:
        self.shuffle(rows)
        keyed_rows = [row | {id_column: 2**60 + i} for i, row in enumerate(rows)]
        return (
            keyed_rows + self.sample(keyed_rows, len(rows) // 10) + keyed_rows[:1] * 40
        )


def _metric_samples(dice: Dice) -> list[dict]:
    rows = []
    for _ in range(3600):
        ts = dice.time()
        service = dice.pick(*SERVICE_NAMES)
        metric = dice.pick("cpu", "cpu", "memory", "latency")
        is_spike = (
            40 <= ts.minute <= 55
            and (service != "hub" or ts.hour == 0)
            or dice.random() < 0.02
        )
        value = 7.1 if service == "cache" else dice.gauss(96 if is_spike else 35, 3)
        sample = {
            "ts": dice.maybe(ts, 0.01),
            "service": service,
            "metric_name": metric,
            "value": dice.measure(value),
        }
        rows.append(
            sample | {"unit": dice.pick("percent"), "received_at": dice.arrival(ts)}
        )
    short_series = [
        {
            "ts": at(n),
            "service": "brief",
            "metric_name": "cpu",
            "value": 5.0 + n % 2 + 90 * (n > 12),
        }
        for n in range(20)
    ]
    return dice.redelivered(
        rows + [row | {"received_at": row["ts"]} for row in short_series], "event_id"
    )


def _app_logs(dice: Dice) -> list[dict]:
    def make_log(
        trace_id: str | None, span_id: int | None, parent_span_id: int | None
    ) -> dict:
        ts = dice.time()
        return {
            "ts": dice.maybe(ts, 0.02),
            "trace_id": trace_id,
            "span_id": None if span_id is None else f"s{span_id}",
            "parent_span_id": None if parent_span_id is None else f"s{parent_span_id}",
            "service": dice.pick(*SERVICE_NAMES),
            "level": dice.pick("INFO", "WARN", "ERROR", " error ", "CRITICAL", "DEBUG"),
            "path": dice.pick("/a", "/b"),
            "message": dice.pick(
                "ok", "query timeout\n\tat line 3", "書き込み失敗", "out of memory"
            ),
            "status": dice.pick(200, 204, 401, 403, 499, 500, 503),
            "latency_ms": dice.measure(dice.choice([dice.uniform(5, 4000), 2000.0])),
            "user_id": dice.pick(1, 1, 1, 1, 2, dice.randrange(50)),
            "received_at": dice.arrival(ts),
        }

    random_traces = [
        make_log(
            dice.maybe(f"t{dice.randrange(90)}"),
            dice.pick(*range(9)),
            dice.pick(None, *range(9)),
        )
        for _ in range(900)
    ]
    deep_trace = [make_log("deep", n, n - 1 if n else None) for n in range(40)] + [
        make_log("deep", 50 + n, 50 + (n + 1) % 3) for n in range(4)
    ]
    wide_trace = [
        make_log("wide", n, 99)
        | {"service": "hub", "level": "ERROR", "ts": at(30 - n % 2)}
        for n in range(40)
    ]
    return dice.redelivered(random_traces + deep_trace + wide_trace, "log_id")


def _apm_samples(dice: Dice) -> list[dict]:
    def make_sample(is_anomaly: bool) -> dict:
        return {
            "ts": dice.maybe(dice.time()),
            "trace_id": dice.maybe(f"trace-{is_anomaly}-{dice.randrange(400)}"),
            "span_id": "s1",
            "parent_span_id": dice.maybe("s0", 0.05),
            "service": dice.pick(*SERVICE_NAMES),
            "cpu": dice.measure(
                round(dice.gauss(90, 14) if is_anomaly else dice.gauss(45, 12))
            ),
            "memory": dice.measure(
                round(dice.gauss(88, 10) if is_anomaly else dice.gauss(50, 10))
            ),
            "latency": dice.measure(
                dice.uniform(300, 900) if is_anomaly else dice.uniform(20, 200)
            ),
            "throughput": dice.maybe(dice.randint(50, 200), 0.02),
            "is_anomaly": dice.maybe(is_anomaly),
        }

    return dice.redelivered(
        [make_sample(dice.random() < 0.35) for _ in range(1400)], "sample_id"
    )


def _stream_records(dice: Dice) -> list[dict]:
    def make_payload(event_no: int) -> str | None:
        naive_ts = dice.time().replace(tzinfo=None).isoformat()
        fields = {
            "event_id": dice.pick(*[f"e{event_no}"] * 12, "", 7),
            dice.choice(["service", "service", "service_name"]): dice.pick(
                *SERVICE_NAMES
            ),
            "timestamp": dice.pick(
                *[naive_ts, f"{naive_ts}Z", f"{naive_ts}+05:30"] * 4,
                "2025-02-30T10:00:00Z",
                "2025-01-30",
                5,
            ),
            "type": dice.pick(*["log", "metric", "apm"] * 4, "Metric"),
            "level": dice.pick("info", "Error", "verbose"),
            "metric_name": dice.pick("cpu", "heap", "", 3),
            "value": dice.pick(1, 2.5, "3.25", "-4", "NaN", True, [1]),
            "unit": dice.pick("MiB", "GiB", "s", "ms", "mib", 9),
        }
        payload = json.dumps(fields, indent=dice.choice([None, None, 1]))
        return dice.pick(
            *[payload] * 20, payload[:-9], f"[{payload}]", f"{payload} x", ""
        )

    payloads = [make_payload(event_no) for event_no in range(260)]
    rows = []
    for sequence_no, payload in enumerate(payloads + dice.sample(payloads, 60)):
        encoding = dice.choice(["plain", "base64"])
        if encoding == "base64" and payload is not None:
            payload = (
                dice.choice([""] * 20 + ["%%"])
                + base64.b64encode(payload.encode()).decode()
            )
        rows.append(
            dict(
                sequence_no=sequence_no,
                stream_name="metrics",
                received_at=at(sequence_no),
                payload_encoding=encoding,
                payload=payload,
            )
        )
    return rows


def _monitor_signals(dice: Dice) -> list[dict]:
    detector_families = {
        "endpoint_v1": "ml",
        "endpoint_v2": "ml",
        "band": "statistical",
        "limit": "rule",
        "mesh": "graph",
    }
    rows = []
    for _ in range(260):
        ts = dice.time()
        check_key = {
            "ts": dice.maybe(ts),
            "service": dice.pick(*SERVICE_NAMES),
            "metric_name": dice.pick("cpu", "memory"),
        }
        for detector in dice.choices(list(detector_families), k=6):
            observation = {
                "value": dice.measure(dice.choice([10.0, 15.0, 20.0, 30.0])),
                "baseline": dice.measure(10.0),
            }
            detection = {
                "family": detector_families[detector],
                "detector": detector,
                "flagged": dice.pick(True, True, False),
            }
            rows.append(
                check_key | observation | detection | {"received_at": dice.arrival(ts)}
            )
    return dice.redelivered(rows, "signal_id")


def _service_catalog(dice: Dice) -> list[dict]:
    def make_shift() -> dict | None:
        interval = {
            "starts_at": dice.maybe(dice.time()),
            "ends_at": dice.maybe(dice.time(), 0.3),
        }
        return dice.maybe({"engineer": dice.pick("ari", "bo", "cy", "")} | interval)

    def make_route() -> dict | None:
        conditions = {
            "severity": "high",
            "incident_type": "cpu_spike",
            "business_hours": dice.random() < 0.5,
        }
        destination = {
            "channel": dice.pick("slack", "email", ""),
            "target": dice.pick("#alerts", "team"),
        }
        return dice.maybe(
            {name: dice.maybe(value, 0.6) for name, value in conditions.items()}
            | destination
        )

    return [
        {
            "service": service,
            "service_group": (
                None
                if service == "db"
                else "core" if service in ("hub", "auth") else "rim"
            ),
            "environment": dice.pick("prod", "dev"),
            "team": dice.pick("red", "blue", None),
            "callees": callees,
            "on_call": dice.maybe([make_shift() for _ in range(6)]),
            "routes": dice.maybe([make_route() for _ in range(4)]),
        }
        for service, callees in CALLEES.items()
    ]


def _context_events(dice: Dice) -> list[dict]:
    def make_event() -> dict:
        base_fields = {
            "kind": dice.choice(["deploy", "config", "business"]),
            "service": dice.pick(None, *SERVICE_NAMES),
        }
        return base_fields | {
            "title": dice.pick("sale", "Sale", "v2"),
            "starts_at": dice.time(),
            "ends_at": dice.maybe(dice.time(), 0.2),
        }

    return dice.redelivered([make_event() for _ in range(130)], "context_id")


def _incident_tickets(dice: Dice) -> list[dict]:
    def make_ticket(ticket_no: int) -> dict:
        start = dice.time()
        return {
            "incident_id": f"INC-{ticket_no}",
            "service": dice.pick(*SERVICE_NAMES),
            "incident_type": dice.pick(*ANOMALY_TYPES),
            "severity": dice.pick("low", "medium", "high", "critical", "High"),
            "started_at": start,
            "detected_at": start + timedelta(minutes=dice.randint(-1, 5)),
            "ended_at": dice.maybe(
                start + timedelta(minutes=dice.randint(-3, 20)),
                0.3 if start > at(1440) else 0,
            ),
            "symptoms": dice.maybe(
                [
                    dice.pick(*WORDS)
                    for _ in range(dice.choice([0, 1, 2, 3, 3, 4, 6, 9, 40]))
                ]
            ),
            "summary": dice.maybe(" ".join(dice.choices(WORDS, k=3))),
            "embedding": dice.vector(),
        }

    return [make_ticket(ticket_no) for ticket_no in range(150)]


def _alert_actions(dice: Dice) -> list[dict]:
    def make_action() -> dict:
        base_fields = {
            "incident_id": f"INC-{dice.choice([0, dice.randrange(160), dice.randrange(160)])}",
            "ts": dice.time(),
        }
        return base_fields | {
            "action_type": dice.choice(
                ["acknowledged", "resolved", "reopened", "noted"]
            ),
            "actor": dice.pick("ari", None),
        }

    return dice.redelivered([make_action() for _ in range(330)], "action_id")


def _operator_feedback(dice: Dice) -> list[dict]:
    def make_review() -> dict:
        flags = {
            name: dice.pick(True, False)
            for name in (
                "is_false_positive",
                "root_cause_correct",
                "remediation_effective",
            )
        }
        text_fields = {
            "reason": dice.pick("pool", "Pool", "loop"),
            "action_taken": dice.pick("restart", "rollback"),
        }
        return (
            {"incident_id": f"INC-{dice.randrange(160)}", "submitted_at": dice.time()}
            | flags
            | text_fields
        )

    reviews = [make_review() for _ in range(220)]
    adjustments = ["none", "up", "up", "down", "down", "Up"]
    return dice.redelivered(
        [row | {"severity_adjustment": dice.pick(*adjustments)} for row in reviews],
        "feedback_id",
    )


def _outbox_entries(dice: Dice) -> list[dict]:
    def make_entry() -> dict:
        route = {
            "channel": dice.choice(["slack", "slack", "slack", "jira"]),
            "priority": dice.pick("low", "high"),
        }
        return route | {
            "queued_at": at(dice.randrange(12)),
            "payload": dice.pick('{"text": "ü"}', '{"cut'),
        }

    return dice.redelivered([make_entry() for _ in range(300)], "idempotency_key")


def _delivery_attempts(dice: Dice) -> list[dict]:
    def make_attempt() -> dict:
        return {
            "idempotency_key": 2**60
            + dice.choice([0, dice.randrange(60), dice.randrange(320)]),
            "attempted_at": at(
                dice.randrange(16), seconds=dice.choice([0, 0, 4, 5, 30])
            ),
            "channel": dice.pick("slack", "email"),
            "outcome": dice.pick(
                "delivered", "rejected", "Delivered", *["timeout"] * 6
            ),
        }

    return dice.redelivered([make_attempt() for _ in range(700)], "attempt_id")


def _wiki_pages(dice: Dice) -> list[dict]:
    def make_body() -> str | None:
        text = " ".join(
            dice.choices([*WORDS, "HUB", "api-2", "über"], k=dice.randint(0, 12))
        )
        links = f'<a href="wiki/{dice.randrange(9)}#top">one</a> [two](wiki/{dice.randrange(200)})'
        return dice.maybe(
            f"Applicable Services: {dice.choice(SERVICE_NAMES)} , db,<br>\n# Steps\n<h2>Steps</h2>{text} {links}"
        )

    rows = []
    for page_id in range(150):
        page = {
            "page_id": 2**60 + page_id,
            "url": f"wiki/{page_id % 145}",
            "space": dice.choice(["runbooks", "postmortems", "faq", "faq"]),
            "title": f"Page {page_id}",
            "author": dice.pick("ari", "bo"),
            "labels": dice.maybe(
                [
                    dice.pick(*["core"] * 12, "rim"),
                    dice.pick(*SERVICE_NAMES),
                    dice.pick(*ANOMALY_TYPES, "core"),
                ]
            ),
            "updated_at": at(dice.randrange(3)),
            "markup": dice.choice(["html", "markdown"]),
            "body": make_body(),
            "embedding": dice.vector(),
        }
        for revision, crawl_date in enumerate(
            [date(2025, 1, 28), date(2025, 1, 30), date(2025, 1, 31)]
        ):
            page = (
                page
                | {"crawl_date": crawl_date, "revision": revision}
                | ({"body": make_body()} if dice.random() < 0.2 else {})
            )
            rows += [page] * dice.choice([0, 2, *[1] * 12])
    return rows


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table except the raw objects, keyed by table name."""
    builders = [
        _metric_samples,
        _app_logs,
        _apm_samples,
        _stream_records,
        _monitor_signals,
        _service_catalog,
        _context_events,
        _incident_tickets,
        _alert_actions,
        _operator_feedback,
        _wiki_pages,
        _outbox_entries,
        _delivery_attempts,
    ]
    return {
        build.__name__.lstrip("_"): build(Dice(f"{seed}{build.__name__}"))
        for build in builders
    }
