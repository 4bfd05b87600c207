"""Releases, weights, errors and imputation against plain Python, on persons that the test makes up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import builders
import numpy as np
import pytest
from pyspark.sql import functions as F

from eduweave.operators import calibration, disclosure, imputation, precision
from eduweave.operators.catalog import indicator_metadata, indicator_specs
from eduweave.operators.change import change_decomposition
from eduweave.operators.harmonize import CANONICAL_COLUMNS, CANONICAL_SCHEMA, survey_settings

SURVEYS = {"TST_2019_ONE": 1, "TST_2023_TWO": 2}


@pytest.fixture(scope="module")
def valid(spark):
    rows = [dict(builders.TEXT_SURVEY, survey_year=survey[4:8], survey_name=survey[9:], indicators="attendance,oosr")
            for survey in SURVEYS]
    return survey_settings(builders.catalog(spark, rows)).table


@pytest.fixture(scope="module")
def people():
    rng, rows = random.Random(3), []
    for survey, shift in SURVEYS.items():
        for i in range(900):
            person = dict.fromkeys(CANONICAL_COLUMNS)
            stratum = rng.randrange(7)
            person |= {
                "survey_id": survey, "person_key": i, "_age": rng.choice([*range(5, 20), 30, 70, None]),
                "_sex": rng.choice([1, 1, 2, 2, 9, None]), "_weight": rng.choice([0.5, 1.0, 2.5, 3.0, 0.0, -1.0, None]),
                "_strata": f"s{stratum}" if stratum else None, "_psu": f"p{rng.randrange(1 + stratum)}",
                "_attending": rng.choice([0, 1, 1, 1, None][stratum > 3:]), "_highest_grade": rng.choice([1, 5, None]),
                "_urban": rng.choice([0] * shift + [1, 1, None]), "_wealth": rng.choice([1, 2, 3, 4, 5, 5, 5, None])}
            rows += [person] * (1 + (i % 50 == 0))
    return rows


@pytest.fixture(scope="module")
def canonical(spark, people):
    schema = ", ".join(f"{name} {kind}" for name, kind in CANONICAL_SCHEMA)
    return spark.createDataFrame([tuple(row[name] for name in CANONICAL_COLUMNS) for row in people], schema).cache()


@pytest.fixture(scope="module")
def universes(valid, people):
    """(survey, indicator, level) -> persons of its universe, each with the outcome ``y``."""
    return {(s["survey_id"], s["indicator"], s["level"]): [
        p | {"y": p["_attending"] if s["indicator"] == "attendance" else 1 - p["_attending"]} for p in people
        if p["survey_id"] == s["survey_id"] and None not in (p["_age"], p["_attending"], p["_weight"])
        and s["age_min"] <= p["_age"] <= s["age_max"]] for s in indicator_specs(valid).collect()}


def mean(rows, weight="_weight"):
    used = [p for p in rows if p["_weight"] > 0]
    return sum(p[weight] * p["y"] for p in used) / sum(p[weight] for p in used) if used else None


def rank(rows):
    """Rank of a matrix, in exact fractions."""
    rows, found = [[Fraction(x) for x in row] for row in rows], 0
    for column in range(len(rows[0]) if rows else 0):
        pivot = next((i for i in range(found, len(rows)) if rows[i][column]), None)
        if pivot is not None:
            rows[found], rows[pivot] = rows[pivot], rows[found]
            for i in range(found + 1, len(rows)):
                if rows[i][column]:
                    by = rows[i][column] / rows[found][column]
                    rows[i] = [a - by * b for a, b in zip(rows[i], rows[found], strict=True)]
            found += 1
    return found


def test_no_small_cell_follows_from_released_ones(canonical, valid, universes):
    tables, withheld = defaultdict(dict), defaultdict(set)
    for row in disclosure.disclosure_safe_release(canonical, valid).collect():
        tables[row["survey_id"], row["indicator"], row["level"]][row["sex"], row["location"], row["wealth"]] = row
    assert set(tables) == set(universes)
    for key, table in tables.items():
        counts = Counter()
        for p in universes[key]:
            sex = {1: "male", 2: "female", None: "unknown"}.get(p["_sex"], str(p["_sex"]))
            location = {1: "urban", 0: "rural", None: "unknown"}[p["_urban"]]
            wealth = f"q{p['_wealth']}" if p["_wealth"] else "unknown"
            counts.update(product((sex, "all"), (location, "all"), (wealth, "all")))
        assert {cell: row["n_unweighted"] for cell, row in table.items()} == counts
        finest = [cell for cell in table if "all" not in cell]
        parts = {cell: [all(a in (b, "all") for a, b in zip(cell, fine, strict=True)) for fine in finest] for cell in table}
        by_status = {status: [parts[c] for c, row in table.items() if row["status"] == status]
                     for status in ("released", "withheld", "small")}
        assert table["all", "all", "all"]["status"] == "released" and by_status["small"]

        def derivable(released, small=by_status["small"]):
            own = rank(released)
            return any(rank([*released, cell]) == own for cell in small)

        assert not derivable(by_status["released"])
        for cell in by_status["withheld"][::7]:
            assert derivable([*by_status["released"], cell])
        withheld[key[0], key[2]].add(frozenset(c for c, row in table.items() if row["status"] == "withheld"))
    assert all(len(sets) == 1 for sets in withheld.values())


def test_calibrated_weights_have_the_known_shares(canonical, valid, people, universes):
    factors, report = calibration.calibration_factors(canonical)
    assert {tuple(row)[1:] == (True, []) for row in report.collect()} == {True}
    new = {(r["survey_id"], r["person_key"]): r for r in calibration.calibrated_weights(canonical, factors).collect()}
    for survey in SURVEYS:
        own = [p for p in people if p["survey_id"] == survey and (p["_weight"] or 0) > 0]
        known = [p for p in own if p["_sex"] in (1, 2) and None not in (p["_age"], p["_urban"])]
        weight = {p["person_key"]: new[survey, p["person_key"]]["new_weight"] for p in own}
        total = sum(p["_weight"] for p in known)
        for share, among in ((0.49, lambda p: p["_sex"] == 1), (0.07, lambda p: p["_age"] > 64), (0.45, lambda p: p["_urban"] == 1)):
            assert sum(weight[p["person_key"]] for p in known if among(p)) / total == pytest.approx(share, abs=1e-8)
        assert all(weight[p["person_key"]] == p["_weight"] for p in own if p not in known)
    rows = calibration.calibrated_estimates(canonical, valid, factors).filter("`group` = 'total'").collect()
    assert len(rows) == len(universes)
    for row in rows:
        level = [p | {"new": new[p["survey_id"], p["person_key"]]["new_weight"]}
                 for p in universes[row["survey_id"], row["indicator"], row["level"]]]
        assert (row["original"], row["estimate"]) == pytest.approx((mean(level), mean(level, "new")))


def test_surveys_that_cannot_meet_the_shares_are_reported(canonical):
    women_in_towns = canonical.filter("(_sex = 2) = (_urban = 1)").filter("survey_id = 'TST_2019_ONE'")
    no_old = canonical.filter("survey_id != 'TST_2019_ONE' AND _age < 65")
    factors, report = calibration.calibration_factors(women_in_towns.unionByName(no_old))
    assert {tuple(map(str, row)) for row in report.collect()} == {
        ("TST_2019_ONE", "False", "[]"), ("TST_2023_TWO", "True", "['age']")}
    assert factors.select("survey_id").distinct().count() == 1


def test_small_areas(canonical, valid, universes):
    rows = defaultdict(dict)
    for row in precision.small_area_estimates(canonical, valid).collect():
        rows[row["survey_id"], row["indicator"], row["level"]][row["stratum"]] = row
    for key, persons in universes.items():
        used = [p for p in persons if p["_weight"] > 0]
        rate, areas = mean(used), defaultdict(list)
        for p in used:
            areas[p["_strata"]].append(p)
        areas.pop(None)
        direct = np.array([mean(areas[a]) for a in sorted(areas)])
        weights = [np.array([p["_weight"] for p in areas[a]]) for a in sorted(areas)]
        chance = np.array([rate * (1 - rate) * (w ** 2).sum() / w.sum() ** 2 for w in weights])
        # The best of a fine grid of spreads.
        spread = np.linspace(0, 0.3, 60_001)[:, None] + chance
        means = ((direct / spread).sum(1) / (1 / spread).sum(1))[:, None]
        best = int(np.argmin((np.log(spread) + (direct - means) ** 2 / spread).sum(1)))
        wanted = ((spread[best] - chance) * direct + chance * means[best]) / spread[best]
        found = [rows[key][a] for a in sorted(areas)]
        assert [r["direct"] for r in found] == pytest.approx(direct.tolist())
        assert [r["estimate"] for r in found] == pytest.approx(wanted.tolist(), abs=1e-4)
        assert [r["n_unweighted"] for r in found] == [len(areas[a]) for a in sorted(areas)]


def test_gap_errors_leave_out_one_unit_at_a_time(canonical, valid, universes):
    sides = {"wealth": ("_wealth", 1, 5), "urban": ("_urban", 0, 1)}
    rows = {(r["survey_id"], r["indicator"], r["level"], r["kind"]): r for r in precision.equity_gap_errors(canonical, valid).collect()}
    assert len(rows) == 2 * len(universes)
    for key, persons in universes.items():
        for kind, (column, one, other) in sides.items():
            def gap(people, column=column, one=one, other=other):
                rates = [mean([p for p in people if p[column] == value]) for value in (one, other)]
                return None if None in rates else rates[0] - rates[1]

            units = defaultdict(set)
            for p in persons:
                units[p["_strata"]].add(p["_psu"])
            whole, variance = gap(persons), 0
            for stratum, psus in units.items():
                h = len(psus)
                for psu in psus if h > 1 else ():
                    left = [p | {"_weight": p["_weight"] * h / (h - 1)} if p["_strata"] == stratum else p
                            for p in persons if (p["_strata"], p["_psu"]) != (stratum, psu)]
                    moved = gap(left)
                    variance += (h - 1) / h * ((whole if moved is None else moved) - whole) ** 2
            row = rows[(*key, kind)]
            assert (row["gap"], row["standard_error"]) == pytest.approx((whole, variance ** 0.5))
            assert row["significant"] == (abs(whole) > 1.96 * variance ** 0.5)


def test_change_is_split_into_two_effects(canonical, valid, universes):
    rows = change_decomposition(canonical, valid).collect()
    assert len(rows) == 6
    for row in rows:
        assert (row["survey_id"], row["previous_survey_id"]) == ("TST_2023_TWO", "TST_2019_ONE")
        shares, rates = [], []
        for survey in SURVEYS:
            groups = defaultdict(list)
            for p in universes[survey, row["indicator"], row["level"]]:
                if p["_weight"] > 0:
                    groups[p["_sex"], p["_urban"], p["_wealth"]].append(p)
            total = sum(p["_weight"] for own in groups.values() for p in own)
            shares.append({g: sum(p["_weight"] for p in own) / total for g, own in groups.items()})
            rates.append({g: mean(own) for g, own in groups.items()})
        effect = sum((shares[1].get(g, 0) - shares[0].get(g, 0)) * (rates[0].get(g, rates[1].get(g)) + rates[1].get(g, rates[0].get(g))) / 2
                     for g in shares[0] | shares[1])
        assert row["composition_effect"] == pytest.approx(effect)
        assert row["composition_effect"] + row["rate_effect"] == pytest.approx(row["change"])


def test_answers_come_evenly_from_comparable_donors(canonical, people):
    persons = {(p["survey_id"], p["person_key"]): p for p in people}
    rows = imputation.imputed_answers(canonical).collect()
    pools = defaultdict(set)
    for p in persons.values():
        for variable in imputation.FILLED:
            if p[variable] is not None and None not in (p["_age"], p["_sex"]):
                wide = (p["survey_id"], variable, p["_age"], p["_sex"])
                pools[wide].add(p["person_key"])
                pools[(*wide, p["_urban"], p["_wealth"])].add(p["person_key"])
    uses, filled = defaultdict(Counter), set()
    for row in rows:
        p = persons[row["survey_id"], row["person_key"]]
        wide = (row["survey_id"], row["variable"], p["_age"], p["_sex"])
        narrow = (*wide, p["_urban"], p["_wealth"])
        pool = narrow if narrow in pools else wide
        assert p[row["variable"]] is None and row["donor_key"] in pools[pool]
        assert persons[row["survey_id"], row["donor_key"]][row["variable"]] == row["value"]
        uses[pool][row["donor_key"]] += 1
        filled.add((row["survey_id"], row["person_key"], row["variable"]))
    assert all(max(n.values()) - min(n[d] for d in pools[pool]) <= 1 for pool, n in uses.items())
    assert len(filled) == len(rows) and filled == {
        (*key, v) for key, p in persons.items() for v in imputation.FILLED if p[v] is None and (key[0], v, p["_age"], p["_sex"]) in pools}
    completed = imputation.completed_persons(canonical, imputation.imputed_answers(canonical.orderBy(F.rand(1))))
    assert completed.count() == len(people) and completed.dtypes[:-2] == canonical.dtypes
    left = completed.filter("_attending IS NULL").select("survey_id", "person_key").distinct().count()
    assert left == sum(p["_attending"] is None and (*key, "_attending") not in filled for key, p in persons.items())


def test_indicator_metadata(valid):
    rows = {tuple(row)[:3]: row["definition"] for row in indicator_metadata(valid).collect()}
    assert set(rows) == {(survey, *pair) for survey in SURVEYS for pair in (("oosr", "SDG 4.1.4"), ("attendance", "SDG 4.1"))}
    assert all(rows.values())
