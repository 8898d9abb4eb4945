"""Attack sessions and the logins after them against a plain scan of made-up logins in time order."""

import datetime as dt
import random

from logwarden.operators.rules import brute_force
from logwarden.operators.sessions import attack_sessions, logins_after_attacks

from .helpers import at, events

GAP, SPAN = dt.timedelta(minutes=30), dt.timedelta(minutes=5)


def plain_sessions(rows, threshold=10):
    failures = {}
    for r in rows:
        if r["action"] == "failed_login" and r["timestamp"] and r["source_ip"]:
            failures.setdefault(r["source_ip"], []).append(r)
    found = []
    for ip, fails in failures.items():
        fails.sort(key=lambda r: r["timestamp"])
        sessions = [[fails[0]]]
        for r in fails[1:]:
            if r["timestamp"] - sessions[-1][-1]["timestamp"] >= GAP:
                sessions.append([])
            sessions[-1].append(r)
        for s in sessions:
            peak = start = 0
            for end, r in enumerate(s):
                while r["timestamp"] - s[start]["timestamp"] >= SPAN:
                    start += 1
                peak = max(peak, end - start + 1)
            if peak > threshold:
                found.append((ip, s, peak))
    return found


def made_up_logins(seed):
    rnd = random.Random(seed)
    rows, n = [], 0
    for ip in ("10.0.0.1", "10.0.0.2", "10.0.0.3", None):
        t = rnd.randint(0, 3000)
        for _ in range(400):
            # Quick guesses, pauses of just the gap or the span, and quiet hours that cross midnight.
            t += rnd.choice([0, 1, 5, 20, 20, 40, 300, 1799, 1800, 1801, 9000][: rnd.choice([5, 7, 11])])
            n += 1
            rows.append({
                "source": rnd.choice(["a", "b"]), "file_path": "/f", "line_no": n, "timestamp": at(t) if n % 50 else None,
                "source_ip": ip, "account": rnd.choice(["root", "admin", None]),
                "action": rnd.choice(["failed_login"] * 9 + ["accepted_login", "successful_login"]),
            })
    return rows


def test_sessions_equal_a_plain_scan(spark):
    for seed in (1, 2):
        rows = made_up_logins(seed)
        expected = sorted(
            (ip, s[0]["timestamp"], s[-1]["timestamp"], "CRITICAL" if peak > 20 else "HIGH", len(s), peak,
             len({r["account"] for r in s} - {None}), len({r["source"] for r in s}))
            for ip, s, peak in plain_sessions(rows))
        ev = events(spark, rows)
        got = sorted(tuple(r) for r in attack_sessions(ev).collect())
        assert got == expected and got
        for b in brute_force(ev).collect():
            assert any(s[0] == b.source_ip and s[1] < b.timestamp + SPAN and s[2] >= b.timestamp for s in got)


def test_logins_equal_a_plain_search(spark):
    rows = made_up_logins(3)
    attacks = [r for _, s, _ in plain_sessions(rows) for r in s]
    logins = [r for r in rows if r["action"] != "failed_login" and r["timestamp"]]
    expected = []
    for r in logins:
        who = (r["source"], r["account"])
        before = [a for a in attacks if (a["source"], a["account"]) == who and a["timestamp"] <= r["timestamp"]]
        latest = max((a["timestamp"] for a in before), default=None)
        attacker = min((a["source_ip"] for a in before if a["timestamp"] == latest), default=None)
        new = not any((x["source"], x["account"], x["source_ip"]) == (*who, r["source_ip"]) and x["timestamp"] < r["timestamp"] for x in logins)
        since = None if latest is None else int((r["timestamp"] - latest).total_seconds())
        expected.append((r["line_no"], latest, attacker, since, new))
    got = logins_after_attacks(events(spark, rows)).select("line_no", "attacked_at", "attacker_ip", "seconds_since", "new_address")
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_a_burst_over_two_buckets_is_found(spark):
    rows = [{"source": "s", "file_path": "/f", "line_no": i, "timestamp": at(180 + 20 * i), "source_ip": "10.0.0.9",
             "account": "root", "action": "failed_login"} for i in range(12)]
    ev = events(spark, rows)
    assert brute_force(ev).count() == 0
    assert [(r.peak, r.severity) for r in attack_sessions(ev).collect()] == [(12, "HIGH")]
    assert attack_sessions(ev.limit(0)).count() == 0 == logins_after_attacks(ev.limit(0)).count()
