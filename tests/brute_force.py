"""Brute-force reference implementations used to verify the distributed algorithms."""

import csv
import io
import math
import re
from collections import defaultdict


def components(nodes, edges) -> set[frozenset]:
    """Find connected components using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    result = set()
    unvisited = set(nodes) | set(neighbours)
    while unvisited:
        frontier = {unvisited.pop()}
        component = set(frontier)
        while (
            frontier := set().union(*[neighbours[node] for node in frontier])
            - component
        ):
            component |= frontier
        unvisited -= component
        result.add(frozenset(component))
    return result


def group_by_label(pairs) -> set[frozenset]:
    """Group (member, label) pairs into one set of members per label."""
    members = defaultdict(set)
    for member, label in pairs:
        members[label].add(member)
    return set(map(frozenset, members.values()))


def one_edit_apart(a: str, b: str) -> bool:
    """Return whether the Levenshtein distance between two strings is exactly one."""
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the great-circle distance in km between two (latitude, longitude) points."""
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term)))
    )


def csv_records(content: bytes, encoding: str, columns) -> list[tuple | None]:
    """Parse typed records with Python's CSV reader, returning None for each malformed record."""
    reader = csv.reader(io.StringIO(content.decode(encoding), newline=""))
    header, *records = [row for row in reader if row]
    parsers = {"double": (r"-?\d+(\.\d+)?", float), "string": (r"(?s).*", str)}

    def parse_record(record: list[str]) -> tuple | None:
        cells, values = dict(zip(header, record)), []
        for column in columns:
            pattern, convert = parsers.get(
                column.data_type.simpleString(), (r"-?\d+", int)
            )
            text = cells.get(column.header)
            if text and not re.fullmatch(pattern, text):
                return None
            values.append(convert(text) if text else None)
        return tuple(values)

    return [
        parse_record(record) if len(record) == len(header) else None
        for record in records
    ]
