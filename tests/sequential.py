"""Row-by-row reference implementation of the warehouse, used to verify order-dependent jobs."""

import calendar
from collections import defaultdict
from datetime import datetime

from dimflow.tables import (
    CONTINENTS,
    COUNTRIES,
    DELETE_REQUESTS,
    DIRECT_FACTS,
    FACTS,
    FEED,
    REGIONS,
    YEAR_MOVES,
    YEARS,
)


def is_valid(path, year, air, sea):
    if None in (*path, year, air, sea):
        return False
    return (
        min(air, sea) >= 0
        and air + sea < 2**31
        and year > 0
        and (year >= 1903 or air == 0)
    )


def group_by_batch(feed):
    batches = defaultdict(list)
    for row in sorted(feed):
        batches[row[1]].append(row)
    return dict(sorted(batches.items()))


class SequentialStore:
    """In-memory store that represents members as tuples of names. Only initial members can be referenced by id."""

    def __init__(self, tables):
        continents = {key: (name,) for key, name in tables[CONTINENTS]}
        regions = {
            key: (*continents[parent], name) for key, parent, name in tables[REGIONS]
        }
        self.countries = {
            key: (*regions[parent], name) for key, parent, name in tables[COUNTRIES]
        }
        self.by_id = [continents, regions, self.countries]
        self.members = {path for level in self.by_id for path in level.values()}
        self.years = dict(tables[YEARS])
        self.facts = {
            (*self.countries[key], year): (air, sea)
            for key, year, air, sea in tables[FACTS]
        }

    def _put(self, path, year, measures):
        self.members.update([path[:1], path[:2], path])
        self.years.setdefault(year, calendar.isleap(year))
        self.facts[(*path, year)] = measures

    def load_batch(self, rows):
        """Load a batch atomically. Return the id of the first failing row, or None if all rows were loaded."""
        pending = {}
        for row_id, _, country, _, air, sea, region, continent, year, *_ in rows:
            key = (continent, region, country, year)
            if (
                not is_valid(key[:3], year, air, sea)
                or key in self.facts
                or key in pending
            ):
                return row_id
            pending[key] = (air, sea)
        for key, measures in pending.items():
            self._put(key[:3], key[3], measures)
        return None

    def insert(self, country_id, year, air, sea):
        path = self.countries.get(country_id)
        if (
            None in (path, year, air, sea)
            or year < 1
            or min(air, sea) < 0
            or (*path, year) in self.facts
        ):
            return False
        self._put(path, year, (air, sea))
        return True

    def move(self, country_id, old_year, new_year):
        path = self.countries.get(country_id, ())
        if (
            (*path, old_year) not in self.facts
            or (new_year or 0) < 1
            or (*path, new_year) in self.facts
        ):
            return False
        self._put(path, new_year, self.facts.pop((*path, old_year)))
        return True

    def delete(self, continent_id, region_id, country_id, year):
        roots = {
            level.get(key)
            for level, key in zip(self.by_id, (continent_id, region_id, country_id))
        }
        deleted_paths = {
            path
            for path in self.members
            if not roots.isdisjoint([path[:1], path[:2], path])
        }
        self.members -= deleted_paths
        for level in self.by_id:
            for key in [key for key, path in level.items() if path in deleted_paths]:
                del level[key]
        self.years.pop(year, None)
        self.facts = {
            key: value
            for key, value in self.facts.items()
            if key[:3] not in deleted_paths and key[3] != year
        }
        return True

    def replay(self, tables):
        """Run all statements in timestamp order and return (kind, id, succeeded) for each, in that order."""

        def load(rows):
            return self.load_batch(rows) is None

        statements = [
            (
                max(row[-1] or datetime.min for row in rows),
                "flat_batch",
                batch_id,
                load,
                [rows],
            )
            for batch_id, rows in group_by_batch(tables[FEED]).items()
        ]
        row_handlers = [
            ("direct_insert", DIRECT_FACTS, self.insert),
            ("year_move", YEAR_MOVES, self.move),
            ("delete", DELETE_REQUESTS, self.delete),
        ]
        for kind, table, handler in row_handlers:
            statements += [
                (row[-1] or datetime.min, kind, row[0], handler, row[1:-1])
                for row in set(tables[table])
            ]
        return [
            (kind, key, handler(*args))
            for _, kind, key, handler, args in sorted(statements)
        ]
