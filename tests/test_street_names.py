"""Similar street names against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from patrolscope.plans.street_names import similar_spellings, street_name_groups, with_usual_spelling


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def parts(name):
    words = name.split(" ")
    free = [word for word in words if re.fullmatch("[A-Z]{4,}", word)]
    return "".join(free), [word for word in words if word not in free]


def alike(a, b):
    (x, fixed), (y, other) = parts(a), parts(b)
    return bool(x and y) and fixed == other and edits(x, y) <= (2 if min(len(x), len(y)) >= 8 else 1)


def made_up_names(count):
    """Made-up street names, many of them with letters changed, added or left out."""
    chance, names = random.Random(4), {"", "57TH ST", "67TH ST", "N ANNA", "N ANNANNA", "MAPLE CREST DR", "MAPLECREST DR"}
    while len(names) < count:
        if len(names) % 3:
            letters = list(chance.choice(sorted(names)))
            for _ in range(chance.randrange(1, 3)):
                at = chance.randrange(len(letters) + 1)
                letters[at : at + chance.randrange(2)] = chance.choice(["", "A", "N", "E"])
            names.add(" ".join("".join(letters).split()))
        else:
            names.add(f"{chance.choice('NS')} {''.join(chance.choices('ANERST', k=chance.randrange(4, 11)))} {chance.choice(['ST', 'DR'])}")
    return sorted(names)


def test_similar_names_equal_a_comparison_of_all_pairs(spark):
    names = made_up_names(500)
    want = {(i, j) for i, a in enumerate(names) for j, b in enumerate(names) if i != j and alike(a, b)}
    found = similar_spellings(spark.createDataFrame(list(enumerate(names)), "name long, spelling string")).collect()
    assert len(want) > 200 and {tuple(row) for row in found} == want and len(found) == len(want)


def test_mistakes_join_the_usual_spelling(spark):
    # Made-up addresses, some misspelt on purpose.
    rows = [("12  N ALDER   ST", None)] * 30 + [("7 N ALDR ST", "n aldeer st"), ("N ELDER ST", None), ("S ALDER ST", None), (None, "")]
    rows += [("N OLDER ST", None)] * 20
    incidents = spark.createDataFrame(rows, "location string, cross_street string")
    groups = street_name_groups(incidents)
    assert {tuple(row) for row in groups.collect()} == {
        ("N ALDER ST", "N ALDER ST", 30), ("N ALDER ST", "N ALDR ST", 1), ("N ALDER ST", "N ALDEER ST", 1), ("N ALDER ST", "N ELDER ST", 1),
    }
    spelt = with_usual_spelling(incidents, groups).where("cross_street is not null or location like '%LDER ST'").distinct().collect()
    assert {tuple(row) for row in spelt} == {
        ("7 N ALDER ST", "N ALDER ST"), ("N ALDER ST", None), ("S ALDER ST", None), ("N OLDER ST", None), (None, ""),
    }
    assert street_name_groups(incidents.limit(0)).isEmpty()
