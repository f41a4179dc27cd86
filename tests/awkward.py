"""A small edge-case dataset with duplicates, dangling foreign keys and boundary values.

All data is synthetic, including the malformed log lines.
"""

import json
from random import Random

from tests.support import to_epoch

LARGE_ID = 2**62
CONFERENCE = "mod_bigbluebuttonbn"

TEXTS = [
    "",
    " ",
    "Arts",
    "arts",
    " Arts ",
    "Ñandú 🎓",
    'a|b "c" \\',
    "two\nlines",
    "cr\r\nlf",
    "007",
]
USER_IDS = [*range(1, 13), LARGE_ID + 1, LARGE_ID + 6]
COURSE_IDS = [*range(1, 11), LARGE_ID + 1, LARGE_ID + 3]
CATEGORY_IDS = [*range(1, 15), LARGE_ID + 2]
METHOD_IDS = [*range(1, 30), LARGE_ID + 4]

_ANCHOR_TIMES = [
    to_epoch(time)
    for time in (
        "2023-12-03",
        "2024-01-01",
        "2024-03-10 02:30",
        "2024-03-10 07:30",
        "2024-04-01",
        "2024-04-07",
        "2024-05-30",
        "2024-06-28 06:00",
        "2024-06-29",
    )
]
_OFFSETS = [0, 0, 1, 299, 300, 600, 601, 1800, 1801, 3600, 3601, 14400, 14401]
_ACTIONS = [
    *[("meeting", "joined")] * 4,
    ("meeting", "left"),
    ("meeting", "created"),
    ("meeting", "ended"),
    ("activity", "viewed"),
    ("recording", "viewed"),
    ("user_login", "failed"),
    (None, None),
]


class _RandomValueGenerator(Random):
    def maybe(self, *values):
        """Return a random choice from `values`, or occasionally None."""
        return None if self.random() < 0.08 else self.choice(values)

    def time(self) -> int:
        return self.choice(_ANCHOR_TIMES) + self.choice((-1, 1)) * self.choice(_OFFSETS)

    def optional_time(self) -> int | None:
        return self.maybe(0, self.time(), self.time(), self.time())

    def link(self, ids: list[int]) -> int | None:
        """Return a foreign key skewed towards one id. It may also be 0, unknown or None."""
        return ids[1] if self.random() < 0.3 else self.maybe(*ids, 0, 999)


def _generate_categories(rng: _RandomValueGenerator) -> list[dict]:
    paths: dict[int, str] = {}
    rows = []
    for key in CATEGORY_IDS:
        parent = rng.choice([0, *list(paths)[-3:]]) if key > 3 else 0
        paths[key] = f"{paths.get(parent, '')}/{key}"
        rows.append(
            {
                "id": key,
                "parent": parent,
                "path": paths[key],
                "depth": paths[key].count("/"),
            }
        )
    invalid_paths = [
        None,
        "",
        "/",
        "7",
        "/x/1/5",
        "/1/1/2/6",
        "/1//2/7",
        "/999/2/8/",
        "/2.0/3/9",
    ]
    invalid_parents = [None, 999, 22, 24, 23, 23, 20, 1, 21]
    for key, (path, parent) in enumerate(
        zip(invalid_paths, invalid_parents, strict=True), start=20
    ):
        rows.append(
            {"id": key, "parent": parent, "path": path, "depth": rng.maybe(0, 1, 3)}
        )
    return [
        row | {"name": rng.maybe(*TEXTS), "visible": rng.maybe(0, 1)} for row in rows
    ]


def _generate_course(rng: _RandomValueGenerator, key: int) -> dict:
    time_columns = ("startdate", "enddate", "timecreated", "timemodified")
    return (
        {"id": key, "category": rng.maybe(0, 999, *CATEGORY_IDS, *range(20, 29))}
        | {"originalcourseid": rng.maybe(None, None, key, 999, *COURSE_IDS)}
        | {
            column: rng.maybe(*TEXTS)
            for column in ("fullname", "idnumber", "summary", "lang")
        }
        | {column: rng.optional_time() for column in time_columns}
    )


def _generate_user(rng: _RandomValueGenerator, key: int) -> dict:
    emails = (
        "",
        " ",
        "a@example.org",
        " A@Example.org ",
        "É@example.org",
        "é@example.org",
        "07",
    )
    return {
        "id": key,
        "deleted": 0 if key < 7 else rng.maybe(0, 0, 1, 2),
        "suspended": 0 if key < 7 else rng.maybe(0, 0, 0, 1, 2),
        "username": rng.maybe(*TEXTS),
        "email": rng.maybe(*emails),
        "idnumber": rng.maybe("", "7", "07", " 07", "x", "X", str(key), str(key)),
        "firstaccess": rng.optional_time(),
        "lastaccess": rng.optional_time(),
    }


def _generate_enrolment(rng: _RandomValueGenerator) -> dict:
    return {
        "userid": rng.link(USER_IDS),
        "enrolid": rng.link(METHOD_IDS),
        "status": rng.maybe(0, 0, 1, 2),
    } | {
        column: rng.optional_time()
        for column in ("timestart", "timeend", "timecreated")
    }


def _generate_enrolment_changes(
    rng: _RandomValueGenerator, enrolments: list[dict]
) -> list[dict]:
    changes = []
    for i in range(150):
        key = rng.choice([2, 2, 2, *range(1, 30), 900, 901, LARGE_ID + 5])
        op = rng.choice(["insert", "update", "update", "delete", "DELETE"])
        values = (
            {}
            if op == "delete"
            else rng.choice([*enrolments[:3], {}, _generate_enrolment(rng)])
        )
        change = {
            "change_id": i * 20_000,
            "id": key,
            "op": op,
            "changed_at": rng.time(),
        }
        changes += [values | change] * rng.choice((1, 1, 2))
    return rng.sample(changes, len(changes))


def _generate_counter(rng: _RandomValueGenerator) -> dict:
    monday = to_epoch("2023-12-25") + rng.randrange(29) * 7 * 86400
    return {
        "courseid": rng.link(COURSE_IDS),
        "userid": rng.link(USER_IDS),
        "timeend": rng.maybe(
            *[monday] * 6, monday + 1, monday - 1, to_epoch("2024-05-31")
        ),
        "stattype": rng.maybe(*["activity"] * 5, "logins", "Activity", "activity "),
        "statsreads": rng.maybe(0, 0, 1, 2, 3, 5, 8, 13, 5000),
        "statswrites": rng.maybe(0, 0, 1, 2),
    }


def _generate_event(rng: _RandomValueGenerator, key: int) -> dict:
    target, action = rng.choice(_ACTIONS)
    ip_addresses = (
        "192.0.2.1",
        "192.0.2.1",
        "010.4.0.9",
        "192.0.2.1\n",
        " 192.0.2.1",
        "2001:db8::1",
        "",
    )
    return {
        "id": key,
        "timecreated": rng.time(),
        "component": rng.maybe(
            *[CONFERENCE] * 5, CONFERENCE.upper(), "core", "mod_quiz", "Ñ"
        ),
        "eventname": rng.maybe("\\core\\event", ""),
        "contextlevel": rng.maybe(10, 30, 40, 50, 60, 80, *[70] * 6),
        "contextinstanceid": rng.link([1, 2, 3, 4, LARGE_ID + 7]),
        "action": action,
        "target": target,
        "crud": rng.maybe("r", "r", "c", "u", "d", "R"),
        "origin": rng.maybe("web", "ws"),
        "ip": rng.maybe(*ip_addresses),
        "courseid": rng.link(COURSE_IDS),
        "userid": rng.link(USER_IDS),
    }


def _generate_log(rng: _RandomValueGenerator) -> list[dict]:
    keys = rng.sample([*range(1, 2500), *range(LARGE_ID, LARGE_ID + 100)], 2599)
    events = [_generate_event(rng, key) for key in keys]
    for event in events[:40]:
        burst_time = _ANCHOR_TIMES[1] + rng.choice((-300, -1, 0, 299, 300))
        event.update(
            target="user_login", action="failed", ip="192.0.2.9", timecreated=burst_time
        )
    events[100:130] = [events[99] | {"id": key} for key in keys[100:130]]
    return events


def _generate_log_line(rng: _RandomValueGenerator) -> dict:
    event = _generate_event(rng, rng.choice([5, LARGE_ID + 500, *range(3000, 3080)]))
    valid_json = json.dumps(event)
    invalid_field = {
        rng.choice(["id", "timecreated", "userid"]): rng.choice(["7", 1.0, 2**63, None])
    }
    extra_fields = {
        "other": rng.choice([{"b": [1, "é"], "a": None}, 5, True, 'q"\\\n']),
        "node": {},
    }
    payloads = [
        *[valid_json] * 6,
        f" \t{valid_json}\r\n",
        json.dumps(event | invalid_field),
        json.dumps(extra_fields | event),
        rng.choice(
            [
                valid_json[:40],
                valid_json + "x",
                valid_json + valid_json,
                f"{valid_json},{valid_json}",
                valid_json + "]}",
            ]
        ),
        rng.choice(["", "null", "{}", f"[{valid_json}]", valid_json.replace('"', "'")]),
    ]
    return {
        "file_name": rng.choice(["a.jsonl", "A.jsonl", "b.jsonl"]),
        "received_at": event["timecreated"] + rng.choice((-5, 0, 3600, 3601, 90_000)),
        "payload": rng.maybe(*payloads),
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all source tables in the format expected by `write_source`."""
    rng = _RandomValueGenerator(seed)
    courses = [_generate_course(rng, key) for key in [*COURSE_IDS, *range(20, 45)]]
    updated_courses = [
        rng.choice([row, row | {"lang": "xx"}, _generate_course(rng, row["id"])])
        for row in courses
    ]
    enrolments = [_generate_enrolment(rng) for _ in range(400)]
    role_names = ["student", "teacher", "editingteacher", "Student", None]
    return {
        "categories": _generate_categories(rng),
        "courses": courses,
        "next_courses": [
            *updated_courses[2:],
            _generate_course(rng, 77) | {"enablecompletion": 1},
        ],
        "users": [_generate_user(rng, key) for key in [*USER_IDS, *range(20, 30)]],
        "roles": [{"shortname": name} for name in role_names],
        "methods": [
            {
                "id": key,
                "courseid": 2 if key == 2 else rng.link(COURSE_IDS),
                "roleid": rng.maybe(*[1] * 6, 2, 2, 3, 4, 5, 0, 99),
            }
            for key in METHOD_IDS
        ],
        "enrolments": enrolments,
        "changes": _generate_enrolment_changes(rng, enrolments),
        "weekly": [_generate_counter(rng) for _ in range(900)],
        "monthly": [_generate_counter(rng) for _ in range(500)],
        "log": _generate_log(rng),
        "lines": [_generate_log_line(rng) for _ in range(300)],
    }
