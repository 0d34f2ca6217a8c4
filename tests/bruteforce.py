"""Plain-Python versions of the rules, row by row, to check the Spark jobs on small inputs."""

from __future__ import annotations

import hashlib
import json
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq

from ticketlens.schemas import EXTRACT_TABLES, SCHEMAS

TS_COLS = ["created_at", "updated_at", "first_response_at", "in_progress_at", "resolved_at", "closed_at"]
REQUIRED = TS_COLS[:4]
TICKET_COLUMNS = [
    "ticket_id", "ticket_type", "created_at", "updated_at", "first_response_at", "in_progress_at", "resolved_at",
    "closed_at", "priority", "impact", "urgency", "category_id", "subcategory_id", "assigned_team_id",
    "assigned_agent_id", "customer_id", "business_unit", "region", "channel", "status", "sla_target_hours",
    "first_response_minutes", "resolution_minutes", "reopened_count", "escalation_count", "satisfaction_score",
    "short_description", "source_system", "generated_batch_id",
]

_EXT = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})$")
_BASIC = re.compile(r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})(Z|[+-]\d{4})$")
_EXT_LOCAL = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?$")
_BASIC_LOCAL = re.compile(r"^\d{8}(T\d{4}(\d{2})?)?$")


def rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def parse_text(text):
    """(instant or None, problem or None) for one text time, following the accepted forms."""
    if text is None:
        return None, "missing"
    m = _EXT.match(text)
    if m:
        y, mo, d, h, mi, s, frac, zone = m.groups()
        fraction = (frac or "")[:6].ljust(6, "0")
        iso = f"{y}-{mo}-{d}T{h}:{mi}:{s or '00'}.{fraction}{'+00:00' if zone == 'Z' else zone}"
    else:
        m = _BASIC.match(text)
        if m:
            y, mo, d, h, mi, s, zone = m.groups()
            z = "+00:00" if zone == "Z" else f"{zone[:3]}:{zone[3:]}"
            iso = f"{y}-{mo}-{d}T{h}:{mi}:{s}.000000{z}"
        else:
            iso = None
    if iso is not None:
        try:
            return datetime.fromisoformat(iso).astimezone(timezone.utc), None
        except ValueError:
            return None, "invalid"
    local = _EXT_LOCAL.match(text) or _BASIC_LOCAL.match(text)
    if local:
        try:
            candidate = text.replace(" ", "T", 1) if _EXT_LOCAL.match(text) else text
            datetime.fromisoformat(candidate)
            return None, "zone"
        except ValueError:
            return None, "invalid"
    return None, "invalid"


def reason(column: str, problem: str) -> str:
    return {"missing": f"{column} is required", "zone": f"{column} must include a timezone",
            "invalid": f"{column} must be an ISO-8601 timestamp"}[problem]


def classify_row(row: dict):
    """(rule, reason, parsed times) of one feed row."""
    parsed, first = {}, None
    for c in TS_COLS:
        value, problem = parse_text(row[c])
        parsed[c] = value
        if problem == "missing" and c not in REQUIRED:
            continue
        if problem and first is None:
            first = (c, problem)
    if first:
        return "invalid_timestamp", reason(*first), parsed
    if row["ticket_id"] is None or row["ticket_id"] == "":
        return "required_ticket_id", "ticket_id is required", parsed
    if parsed["updated_at"] < parsed["created_at"]:
        return "ticket_timestamp_order", "updated_at is earlier than created_at", parsed
    return None, None, parsed


def iso_z(value: datetime) -> str:
    return value.astimezone(timezone.utc).isoformat().replace("+00:00", "Z")


def checksum(row: dict, parsed: dict) -> str:
    record = {c: (parsed[c] if c in TS_COLS else row[c]) for c in TICKET_COLUMNS}
    text = json.dumps(record, sort_keys=True, separators=(",", ":"),
                      default=lambda v: iso_z(v) if isinstance(v, datetime) else str(v))
    return hashlib.sha256(text.encode()).hexdigest()


def batch_key(batch_id: str):
    hour = batch_id.split("-", 1)[1] if "-" in batch_id else ""
    return hour, batch_id


def replay(feed_rows: list[dict]):
    """Ingest every batch in delivery order, one row at a time, as the incremental job specifies."""
    batches: dict[str, list[dict]] = {}
    for r in feed_rows:
        batches.setdefault(r["batch_id"], []).append(r)
    mark = None
    staging: dict[tuple, str] = {}
    out = {}
    late = []
    for b in sorted(batches, key=batch_key):
        rows_b = sorted(batches[b], key=lambda r: r["line_no"])
        before = mark
        inserted = updated = quarantined = 0
        after = mark
        for r in rows_b:
            rule, _, parsed = classify_row(r)
            if rule:
                quarantined += 1
                continue
            u = parsed["updated_at"]
            if before is not None and u <= before:
                late.append((b, r["line_no"], r["ticket_id"], u, before))
                continue
            key = (b, r["ticket_id"])
            c = checksum(r, parsed)
            if key not in staging:
                inserted += 1
            elif staging[key] != c:
                updated += 1
            staging[key] = c
            after = u if after is None else max(after, u)
        mark = after
        out[b] = ("partial" if quarantined else "succeeded", inserted, updated, quarantined, before, after)
    return out, late


def broken_rules(t: dict[str, list[dict]]) -> list[tuple[str, int, str]]:
    """(table, row index, rule) for every declared constraint that a row breaks."""
    out = []
    statuses = ["new", "assigned", "in_progress", "resolved", "closed"]
    nullable = {"resolved_at", "closed_at", "resolution_minutes", "satisfaction_score"}
    accepted = {("sla_rules", "priority"): ["P1", "P2", "P3", "P4"], ("tickets", "priority"): ["P1", "P2", "P3", "P4"],
                ("tickets", "status"): statuses, ("ticket_status_history", "status"): statuses}
    rels = [("agents", "team_id", "teams", "team_id"), ("subcategories", "category_id", "categories", "category_id"),
            ("tickets", "category_id", "categories", "category_id"),
            ("tickets", "subcategory_id", "subcategories", "subcategory_id"),
            ("tickets", "assigned_team_id", "teams", "team_id"), ("tickets", "assigned_agent_id", "agents", "agent_id"),
            ("tickets", "customer_id", "customers", "customer_id"),
            ("ticket_status_history", "ticket_id", "tickets", "ticket_id")]
    uniques = [(n, [SCHEMAS[n].fieldNames()[0]]) for n in EXTRACT_TABLES] + [("sla_rules", ["priority"]),
                                                                  ("ticket_status_history", ["ticket_id", "sequence"])]

    def le(a, b):
        return None if a is None or b is None else a <= b

    for name in EXTRACT_TABLES:
        for i, r in enumerate(t[name]):
            for col in r:
                if r[col] is None and not (name == "tickets" and col in nullable):
                    out.append((name, f"not_null_{col}", i))
            for (tn, col), values in accepted.items():
                if tn == name and r[col] is not None and r[col] not in values:
                    out.append((name, f"accepted_values_{col}", i))
            checks = []
            if name == "sla_rules":
                checks = [("check_target_hours_positive", None if r["target_hours"] is None else r["target_hours"] > 0)]
            if name == "ticket_status_history":
                checks = [("check_sequence_positive", None if r["sequence"] is None else r["sequence"] > 0)]
            if name == "tickets":
                def ge0(v):
                    return None if v is None else v >= 0
                s = r["satisfaction_score"]
                checks = [
                    ("check_first_response_minutes_nonnegative", ge0(r["first_response_minutes"])),
                    ("check_resolution_minutes_nonnegative", ge0(r["resolution_minutes"])),
                    ("check_reopened_count_nonnegative", ge0(r["reopened_count"])),
                    ("check_escalation_count_nonnegative", ge0(r["escalation_count"])),
                    ("check_satisfaction_score_range", None if s is None else 1 <= s <= 5),
                    ("check_created_before_first_response", le(r["created_at"], r["first_response_at"])),
                    ("check_first_response_before_in_progress", le(r["first_response_at"], r["in_progress_at"])),
                    ("check_in_progress_before_resolved", le(r["in_progress_at"], r["resolved_at"])),
                    ("check_resolved_before_closed", le(r["resolved_at"], r["closed_at"])),
                    ("check_closed_requires_resolved", r["closed_at"] is None or r["resolved_at"] is not None),
                    ("check_updated_after_created", le(r["created_at"], r["updated_at"])),
                ]
            out += [(name, rule, i) for rule, ok in checks if ok is False]
        for tn, cols in uniques:
            if tn != name:
                continue
            counts = {}
            for r in t[name]:
                k = tuple(r[c] for c in cols)
                if None not in k:
                    counts[k] = counts.get(k, 0) + 1
            out += [(name, "unique_" + "_".join(cols), i) for i, r in enumerate(t[name])
                    if None not in tuple(r[c] for c in cols) and counts[tuple(r[c] for c in cols)] > 1]
        for child, col, parent, pcol in rels:
            if child != name:
                continue
            parents = {p[pcol] for p in t[parent]}
            out += [(name, f"relationship_{col}", i) for i, r in enumerate(t[name])
                    if r[col] is not None and r[col] not in parents]
    return [(name, i, rule) for name, rule, i in out]
