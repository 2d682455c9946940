"""Plain-Python statements of the jobs' semantics, for brute-force comparison on small tables."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow.parquet as pq


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def unique_by(rows_: list[dict], key: str) -> list[dict]:
    seen = {}
    for r in rows_:
        seen.setdefault(r[key], r)
    return list(seen.values())


def exact_round2(x: Fraction) -> Decimal:
    """Round an exact fraction half up (away from zero) to two places."""
    scaled = x * 100
    sign = -1 if scaled < 0 else 1
    q, r = divmod(abs(scaled.numerator), scaled.denominator)
    if 2 * r >= scaled.denominator:
        q += 1
    return Decimal(sign * q) / 100


def final_grades(folder: str, drop_lowest: bool) -> dict[tuple[int, int], Decimal | None]:
    assignments = {a["assignment_id"]: a for a in rows(folder, "assignments")}
    categories = {c["category_id"]: c for c in rows(folder, "categories")}
    totals = defaultdict(Fraction)
    for c in rows(folder, "categories"):
        totals[c["course_id"]] += Fraction(c["weight_percentage"])
    gated = {k for k, v in totals.items() if v == 100}
    students = {s["student_id"] for s in rows(folder, "students")}
    groups = defaultdict(list)
    for s in unique_by(rows(folder, "scores"), "score_id"):
        a = assignments.get(s["assignment_id"])
        if a is None:
            continue
        ratio = None
        if s["score"] is not None and a["max_points"] != 0:
            ratio = Fraction(s["score"]) / Fraction(a["max_points"])
        groups[(a["course_id"], s["student_id"], a["category_id"])].append(
            (ratio, a["assignment_id"], s["score_id"]))
    sums: dict = {}
    for (course, student, category), items in groups.items():
        if course not in gated or student not in students:
            continue
        if drop_lowest and len(items) > 1:
            items = sorted(items, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))[1:]
        values = [r for r, _, _ in items if r is not None]
        avg = sum(values, Fraction(0)) * 100 / len(values) if values else None
        key = (course, student)
        sums.setdefault(key, None)
        weight = categories.get(category)
        if avg is not None and weight is not None:
            term = avg * Fraction(weight["weight_percentage"]) / 100
            sums[key] = term if sums[key] is None else sums[key] + term
    return {k: (exact_round2(v) if v is not None else None) for k, v in sums.items()}


def contains_ci(text: str, needle: str) -> bool:
    import unicodedata

    def fold(s: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c)).casefold()

    return fold(needle) in fold(text)


def apply_adjustments(folder: str) -> tuple[dict[int, tuple], dict[int, tuple[int, int]]]:
    """Apply bonus requests one by one; returns changed scores and per-adjustment (matched, changed)."""
    assignments = {a["assignment_id"]: a for a in rows(folder, "assignments")}
    names = {s["student_id"]: s["last_name"] for s in rows(folder, "students")}
    scores = {s["score_id"]: dict(s) for s in unique_by(rows(folder, "scores"), "score_id")}
    by_assignment = defaultdict(list)
    for s in scores.values():
        by_assignment[s["assignment_id"]].append(s)
    current = {sid: s["score"] for sid, s in scores.items()}
    affected = {}
    for adj in sorted(rows(folder, "point_adjustments"), key=lambda a: a["adjustment_id"]):
        matched = changed = 0
        a = assignments.get(adj["assignment_id"])
        if a is not None:
            for s in by_assignment[adj["assignment_id"]]:
                if current[s["score_id"]] is None:
                    continue
                needle = adj["last_name_contains"]
                if needle is not None:
                    last = names.get(s["student_id"])
                    if last is None or not contains_ci(last, needle):
                        continue
                matched += 1
                new = min(current[s["score_id"]] + adj["points"], a["max_points"])
                if new != current[s["score_id"]]:
                    changed += 1
                current[s["score_id"]] = new
        affected[adj["adjustment_id"]] = (matched, changed)
    out = {sid: (scores[sid]["score"], v) for sid, v in current.items() if v != scores[sid]["score"]}
    return out, affected


def fold(text: str) -> str:
    import unicodedata

    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)).casefold()


LIMITS = {
    "students": {"first_name": 50, "last_name": 50, "email": 100},
    "courses": {"department": 10, "course_number": 10, "course_name": 100, "semester": 20},
    "categories": {"category_name": 50},
    "assignments": {"assignment_name": 100},
}
UNIQUE = {
    "students": ["email"], "courses": ["department", "course_number", "semester", "year"],
    "enrollments": ["student_id", "course_id"], "categories": ["course_id", "category_name"],
    "assignments": ["course_id", "assignment_name"], "scores": ["student_id", "assignment_id"],
}
ORDER = ["students", "courses", "enrollments", "categories", "assignments", "scores"]


def load_book(folder: str) -> tuple[dict[str, tuple[int, int, int]], dict[str, set]]:
    """Admit rows table by table and id by id; returns (read, loaded, refused) and loaded ids per table."""
    loaded: dict[str, list[dict]] = {}
    summary, ids = {}, {}
    for table in ORDER:
        raw = rows(folder, table)
        if not raw:
            loaded[table], summary[table], ids[table] = [], (0, 0, 0), set()
            continue
        cols = list(raw[0].keys())
        distinct = {tuple(r[c] for c in cols): r for r in raw}
        pk = cols[0]
        ordered = sorted(distinct.values(), key=lambda r: tuple((r[c] is not None, r[c]) for c in [pk] + cols[1:]))
        seen_ids, seen_keys, admitted = set(), set(), []
        par = {t: loaded[t] for t in loaded}
        course_ids = {c["course_id"] for c in par.get("courses", [])}
        student_ids = {s["student_id"] for s in par.get("students", [])}
        pairs = {(e["student_id"], e["course_id"]) for e in par.get("enrollments", [])}
        cat_pairs = {(c["course_id"], c["category_id"]) for c in par.get("categories", [])}
        totals = defaultdict(Decimal)
        for c in par.get("categories", []):
            totals[c["course_id"]] += c["weight_percentage"]
        targets = {(a["assignment_id"], a["course_id"]): a["max_points"] for a in par.get("assignments", [])}
        for r in ordered:
            required = [c for c in cols if not (table == "assignments" and c == "due_date")]
            ok = all(r[c] is not None for c in required)
            ok = ok and all(len(r[c]) <= n for c, n in LIMITS.get(table, {}).items() if r[c] is not None)
            if ok and table == "categories":
                ok = 0 <= r["weight_percentage"] <= 100 and r["course_id"] in course_ids
            if ok and table == "enrollments":
                ok = r["student_id"] in student_ids and r["course_id"] in course_ids
            if ok and table == "assignments":
                ok = (r["max_points"] > 0 and r["course_id"] in course_ids
                      and r["course_id"] in totals and totals[r["course_id"]] == 100
                      and (r["course_id"], r["category_id"]) in cat_pairs)
            if ok and table == "scores":
                cap = targets.get((r["assignment_id"], r["course_id"]))
                ok = (r["score"] >= 0 and cap is not None and r["score"] <= cap
                      and (r["student_id"], r["course_id"]) in pairs)
            if not ok or r[pk] in seen_ids:
                continue
            key = tuple(fold(r[c]) if isinstance(r[c], str) else r[c] for c in UNIQUE[table])
            if key in seen_keys:
                continue
            seen_ids.add(r[pk])
            seen_keys.add(key)
            admitted.append(r)
        if table == "categories":
            sums = defaultdict(Decimal)
            for c in admitted:
                sums[c["course_id"]] += c["weight_percentage"]
            admitted = [c for c in admitted if sums[c["course_id"]] <= 100]
        loaded[table] = admitted
        summary[table] = (len(raw), len(admitted), len(distinct) - len(admitted))
        ids[table] = {r[pk] for r in admitted}
    return summary, ids
