"""Naive single-machine reference implementations used to verify the Spark jobs."""

import csv
import json
import re
from collections import defaultdict
from collections.abc import Iterable

TEXT_LIMITS = {"lastname": 100, "firstname": 100, "faculty": 50, "course": 100}
FIELDS = [*TEXT_LIMITS, "score"]
CSV_NAMES = ["Фамилия", "Имя", "Факультет", "Курс", "Оценка"]


def parse_json_object(text: str | None) -> dict | None:
    """Parse `text` as a JSON object, returning None if it is malformed or not an object."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _parse_record_body(body: str | None) -> dict | None:
    """Return the known fields of a record body, or None if the body or any non-null field is invalid."""
    document = parse_json_object(body)
    if document is None:
        return None
    fields = {name: document[name] for name in FIELDS if name in document}
    for name, value in fields.items():
        if value is None:
            continue
        if name == "score":
            value = (
                int(value)
                if isinstance(value, str) and re.fullmatch(r"-?[0-9]+", value)
                else value
            )
            if value not in range(101):
                return None
            fields[name] = int(value)
        elif not (isinstance(value, str) and 0 < len(value) <= TEXT_LIMITS[name]):
            return None
    return fields


def replay_requests(
    students: Iterable[tuple], requests: Iterable[tuple]
) -> tuple[list[tuple], list[tuple]]:
    """Apply the requests sequentially and return the responses and the final table."""
    table = {
        student_id: dict(zip(FIELDS, fields, strict=True))
        for student_id, *fields in students
    }
    last_id = max(table, default=0)
    responses = []
    for seq, _received_at, method, student_id, body in sorted(requests):
        payload = _parse_record_body(body) if method in ("POST", "PUT") else {}
        if method not in ("POST", "GET", "PUT", "DELETE"):
            outcome = "ignored"
        elif payload is None or (method == "POST" and None in map(payload.get, FIELDS)):
            outcome = "invalid"
        elif method == "POST":
            student_id = last_id = last_id + 1
            outcome, table[student_id] = "created", payload
        elif student_id not in table:
            outcome = "not_found"
        elif None in payload.values():
            outcome = "null_violation"
        elif method == "DELETE":
            outcome = "deleted"
            del table[student_id]
        else:
            outcome = "applied" if method == "PUT" else "found"
            table[student_id].update(payload)
        returns_record = outcome in ("created", "applied", "found")
        responses.append(
            (
                seq,
                outcome,
                *(
                    (student_id, *table[student_id].values())
                    if returns_record
                    else [None] * 6
                ),
            )
        )
    return responses, [
        (student_id, *record.values()) for student_id, record in table.items()
    ]


def parse_csv_fields(line: str) -> list[str]:
    """Split one CSV record into fields, treating line feeds as data even outside quotes."""
    return [
        field.replace("\f", "\n")
        for field in next(csv.reader([line.replace("\n", "\f")]))
    ] or [""]


def loadable_records(lines: Iterable[tuple]) -> list[tuple]:
    """Return `(file_id, line_no, *fields)` for every record of the fully valid files, in load order."""
    lines_by_file = defaultdict(list)
    for file_id, line_no, text in sorted(lines):
        lines_by_file[file_id].append((line_no, text))
    valid_records = []
    for file_id, ((_header_no, header), *data_lines) in lines_by_file.items():
        col_indices = {name: i for i, name in enumerate(parse_csv_fields(header))}
        try:
            records = [
                (
                    record_no,
                    *(parse_csv_fields(text)[col_indices[name]] for name in CSV_NAMES),
                )
                for record_no, text in data_lines
                if text
            ]
        except LookupError:
            continue
        if all(
            re.fullmatch(r" *[+-]?[0-9]+ *", row[-1])
            and -(2**31) <= int(row[-1]) < 2**31
            for row in records
        ):
            valid_records += [(file_id, *row[:-1], int(row[-1])) for row in records]
    return valid_records


def components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())
