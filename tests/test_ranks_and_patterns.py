"""Rank confidence against plain resampling, breach patterns against a count of every pattern, routes of hand-made tickets."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest

from helpers import data_dir
from ticketlens.plans import breach_patterns, movements, rank_confidence
from ticketlens.plans.trends import current_tickets


def test_rank_bounds_hold_the_ranks_of_plain_resamples(spark):
    draw = random.Random(6)
    ratings = {"a": [5] * 3, "b": [4, 5] * 40, "c": [1, 2, 3, 4, 5] * 3, "d": [3], None: [4, 4, 5, 3] * 2, "e": [4, 5], "f": [5, 4] * 100}
    rows = [(team, score, "x") for team, scores in ratings.items() for score in scores] + [("g", None, "x"), ("a", None, "x")]
    got = {r.assigned_team_id: r for r in rank_confidence.team_rank_confidence(spark.createDataFrame(rows, "assigned_team_id string, satisfaction_score int, n string")).collect()}
    assert got.keys() == ratings.keys()
    average = {team: sum(s) / len(s) for team, s in ratings.items()}
    ranks = {team: Counter() for team in ratings}
    for _ in range(4_000):
        again = {team: sum(draw.choices(s, k=len(s))) / len(s) for team, s in ratings.items()}
        for team, mine in again.items():
            ranks[team][1 + sum(other > mine for other in again.values())] += 1 / 4_000
    for team, row in got.items():
        assert (row.rating_count, row.average_satisfaction) == (len(ratings[team]), pytest.approx(average[team]))
        assert row.team_rank == 1 + sum(other > average[team] for other in average.values())
        share = lambda test, seen=ranks[team]: sum(p for rank, p in seen.items() if test(rank))
        assert share(lambda r: r < row.rank_low) <= 0.05 and share(lambda r: r <= row.rank_low) >= 0.01
        assert share(lambda r: r > row.rank_high) <= 0.05 and share(lambda r: r >= row.rank_high) >= 0.01


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_breach_patterns_equal_a_count_of_every_pattern(spark, scale):
    names = breach_patterns.ATTRIBUTES
    tickets = [r for r in current_tickets(spark, data_dir(scale)).collect() if r.resolution_minutes is not None]
    late = lambda r: r.sla_target_hours is not None and r.resolution_minutes > 60 * r.sla_target_hours
    seen, breached = Counter(), Counter()
    for r in tickets:
        for size in range(1, 5):
            for fixed in combinations(names, size):
                pattern = ("+".join(fixed), *[r[n] if n in fixed else None for n in names])
                seen[pattern] += 1
                breached[pattern] += late(r)
    total, bad = len(tickets), sum(map(late, tickets))
    expected = {(*p, n, breached[p]): (breached[p] / n, breached[p] / n / (bad / total)) for p, n in seen.items()
                if breached[p] > 0 and 100 * breached[p] >= bad and breached[p] * total > n * bad}
    got = {tuple(r)[:7]: tuple(r)[7:] for r in breach_patterns.breach_patterns_job(spark, data_dir(scale)).collect()}
    assert expected and got == {k: pytest.approx(v) for k, v in expected.items()}


def test_routes_follow_takeovers_until_the_first_resolution(spark):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    made = {"t1": [(0, "new", None), (1, "assigned", "a"), (2, "in_progress", None), (3, "in_progress", "b"), (4, "in_progress", "a"), (6, "resolved", "a"), (7, "in_progress", "c"), (8, "resolved", "c")],
            "t2": [(0, "new", "a"), (1, "assigned", "b"), (1, "in_progress", "a"), (10, "resolved", None)],
            "t3": [(0, "new", "a"), (1, "closed", "a")], "t4": [(0, "new", None), (5, "resolved", None), (6, "closed", "a")], "t5": [(0, "resolved", "z")]}
    rows = [(t, i, start + timedelta(hours=h), s, team) for t, steps in made.items() for i, (h, s, team) in enumerate(steps, 1)]
    frame = spark.createDataFrame(rows + rows[:6], "ticket_id string, version_no long, changed_at timestamp, status string, assigned_team_id string")
    got = {tuple(r) for r in movements.handoff_routes(frame).collect()}
    assert got == {("a > b > a", 2, 2, 8.0, 10.0), ("z", 0, 1, 0.0, 0.0)}
