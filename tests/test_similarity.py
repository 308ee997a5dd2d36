"""Tests for incident similarity search with symptom sets that are too large to enumerate."""

import random

from tests.support import (
    REFERENCE_QUERIES,
    assert_same_rows,
    at,
    append_input_rows,
    run_sql,
)
from watchloom.operators import search
from watchloom.plans.diagnosis.jobs import similar_past_incidents


def make_similar_tickets(count: int, variants: int) -> list[dict]:
    """Build tickets with ten shared symptoms and two random ones. Start times often tie."""
    rng = random.Random(0)
    shared_symptoms = [f"common {i}" for i in range(10)]
    return [
        {"incident_id": f"INC-{i}", "started_at": at(rng.randrange(count // 2))}
        | {"symptoms": [*shared_symptoms, *map(str, rng.sample(range(variants), 2))]}
        for i in range(count)
    ]


def test_large_sets_match_brute_force(crowded, tmp_path):
    tickets = make_similar_tickets(90, variants=6)
    for i, ticket in enumerate(tickets[:30]):
        ticket["symptoms"] = ticket["symptoms"][i % 8 :]
    data_dir = append_input_rows(
        tmp_path, incident_tickets=tickets, operator_feedback=[]
    )
    assert_same_rows(
        similar_past_incidents(crowded, data_dir),
        run_sql(REFERENCE_QUERIES["similar_past_incidents"], data_dir),
    )


def test_tiled_candidate_count_is_linear_in_ticket_count(spark, tmp_path, monkeypatch):
    def capture_candidates(*args):
        candidates.append(original_over_tiles(*args).checkpoint())
        return candidates[0]

    candidates = []
    original_over_tiles = search.over_tiles
    ticket_count = 6000
    monkeypatch.setattr(search, "over_tiles", capture_candidates)
    data_dir = append_input_rows(
        tmp_path,
        incident_tickets=make_similar_tickets(ticket_count, variants=100),
        operator_feedback=[],
    )
    assert similar_past_incidents(spark, data_dir).count() > 2.99 * ticket_count
    assert candidates[0].count() < 40 * ticket_count
