"""Groups of alike token sets against comparing all pairs. The records are made up for the tests."""

import random
from collections import Counter

import pytest
from sparkminer.plans import vuln


def plain(sets, percent=80):
    group = {k: k for k in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and 10000 * len(sets[a] & sets[b]) ** 2 >= percent ** 2 * len(sets[a]) * len(sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    members = Counter(group.values())
    return sorted((g, k, members[g]) for k, g in group.items() if members[g] > 1)


def test_groups_of_the_feed_match_all_pairs(spark, data_root):
    sets = {}
    for r in vuln.tfidf_normalized(spark, f"{data_root}/sf0.001").select("id", "token").collect():
        sets.setdefault(r.id, set()).add(r.token)
    assert sorted(map(tuple, vuln.justification_groups(spark, f"{data_root}/sf0.001").collect())) == plain(sets)
