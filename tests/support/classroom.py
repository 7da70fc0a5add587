"""A small, valid classroom dataset with hand-computed expected results. Names are fictional."""

from datetime import date, timedelta

from tests.support.tables import timestamp_at

GROUP_MEMBERS = {
    1: (1, 2),
    2: (3, 4),
    3: (5, 6),
    4: (7, 8, 13),
    5: (9, 10, 14),
    6: (11, 12),
}
VM_LAB_IDS = (1, 1, 2, 2, 3, 4, 4, 5)
# Per reservation: (lab id, instructor id).
BOOKINGS = ((1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (4, 6), (1, 1), (2, 2))

# Per scenario: (level, type, time budget in minutes, author, VM, CVEs).
SCENARIOS = (
    ("beginner", "web", 90, 1, 1, (1,)),
    ("intermediate", "network", 120, 2, 2, (3,)),
    ("advanced", "active_directory", 180, 3, 3, (1, 2)),
    ("advanced", "privilege_escalation", 150, 1, 4, (4,)),
    ("intermediate", "password", 105, 2, 5, (5,)),
    ("beginner", "forensics", 75, 4, 6, ()),
    ("intermediate", "crypto", 110, 5, 7, (7,)),
    ("advanced", "web", 135, 6, 8, (6,)),
    ("beginner", "password", 60, 4, 6, (8,)),
    ("intermediate", "forensics", 100, 5, 7, ()),
)

# Per exercise: (group, scenario, minutes, report author, exercise grade, report grade,
# bonus claimants).
EXERCISES = (
    (1, 1, 70, 1, 17, 20, (1, 2)),
    (1, 2, 105, 2, 15, 18, ()),
    (2, 3, 160, 3, 19, 16, (3, 4)),
    (2, 4, 105, 4, 16, 14, ()),
    (3, 5, 80, 5, 18, 12, (5, 6)),
    (4, 6, 60, 7, 14, 15, (7,)),
    (4, 9, 55, 8, 16, 13, (8,)),
    (5, 7, 90, 9, 12, 14, (9,)),
    (5, 10, 80, 10, 17, 16, (10,)),
    (6, 8, 120, 11, 19, 18, (11,)),
    (1, 3, 170, 1, 15, 17, (1,)),
    (2, 1, 80, 3, 18, 19, (3,)),
    (3, 2, 110, 5, 13, 12, (5,)),
    (6, 6, 65, 13, 16, 15, (13,)),
    (4, 7, 100, 7, 11, 10, (7,)),
)

# Id offsets, needed because labs, VMs and CVEs share one id sequence.
VM, CVE = 100, 200


def make_classroom_inputs() -> dict[str, list]:
    return _make_people_inputs() | _make_catalogue_inputs() | _make_activity_inputs()


def _make_people_inputs() -> dict[str, list]:
    return {
        "instructors": [(n, "Tutor", f"No{n}", None) for n in GROUP_MEMBERS],
        "student_groups": [(n, n) for n in GROUP_MEMBERS],
        "students": [
            (n, f"Pupil{20 - n:02d}", "Sample", date(2004, 1, n), group_id)
            for group_id, student_ids in GROUP_MEMBERS.items()
            for n in student_ids
        ],
    }


def _make_catalogue_inputs() -> dict[str, list]:
    scenarios, links = [], []
    for n, (level, scenario_type, minutes, author_id, vm, cves) in enumerate(
        SCENARIOS, 1
    ):
        scenarios.append(
            (
                n,
                level,
                scenario_type,
                "text",
                str(timedelta(minutes=minutes)),
                author_id,
            )
        )
        links += [(n, "vm", VM + vm), *((n, "cve", CVE + cve) for cve in cves)]
    labs = [(n, "laboratory", f"room {n}") for n in sorted(set(VM_LAB_IDS))]
    vms = [
        (VM + n, "vm", None, None, f"host {n}", lab_id)
        for n, lab_id in enumerate(VM_LAB_IDS, 1)
    ]
    cves = [(CVE + n, "cve", f"flaw {n}", f"name {n}") for n in range(1, 9)]
    return {
        "attack_scenarios": scenarios,
        "scenario_links": links,
        "lab_assets": labs + vms + cves,
    }


def _make_activity_inputs() -> dict[str, list]:
    exercises, reports, grades, bonus_claims = [], [], [], []
    for n, row in enumerate(EXERCISES, 1):
        (
            group_id,
            scenario_id,
            minutes,
            author_id,
            exercise_grade,
            report_grade,
            claimant_ids,
        ) = row
        start = timestamp_at(24 * n)
        vm_id = VM + SCENARIOS[scenario_id - 1][4]
        exercises.append(
            (n, group_id, scenario_id, vm_id, start, start + timedelta(minutes=minutes))
        )
        reports.append((n, n, author_id, "text", timestamp_at(24 * n + 5), "graded"))
        grades.append((n, n, exercise_grade, n, report_grade))
        bonus_claims += [(student_id, n, 0) for student_id in claimant_ids]
    return {
        "exercises": exercises,
        "reports": reports,
        "grades": grades,
        "bonus_grades": [(n, *claim) for n, claim in enumerate(bonus_claims, 1)],
        "lab_reservations": [
            (n, *booking, timestamp_at(24 * n), timestamp_at(24 * n + 4))
            for n, booking in enumerate(BOOKINGS, 1)
        ],
    }
