"""Relations between users, products and texts, against plain brute force."""

import random
import re

import numpy as np
import pytest

from riverbed.operators import posts as post_operators
from riverbed.operators.influence import influence, mention_counts, mentioned
from riverbed.operators import together
from riverbed.operators.together import chosen_together
from riverbed.plans import posts, reviews
from riverbed.sources.tables import read_table
from tests.conftest import SF


def _brute_influence(pairs):
    """Scores by solving the equations for (author, names) of each post."""
    users = sorted({u for a, names in pairs for u in [a, *names]})
    at = {u: i for i, u in enumerate(users)}
    w = np.zeros((len(users), len(users)))
    for author, names in pairs:
        for name in set(names) - {author}:
            w[at[author], at[name]] += 1
    out = w.sum(axis=1, keepdims=True)
    moves = np.where(out > 0, w / np.where(out > 0, out, 1), 1 / len(users))
    scores = np.linalg.solve(np.eye(len(users)) - 0.85 * moves.T, np.full(len(users), 0.15 / len(users)))
    return {u: (w[:, at[u]].sum(), scores[at[u]]) for u in users}


def _assert_scores(found, expected):
    rows = {r[0]: r for r in found.collect()}
    assert rows.keys() == expected.keys()
    for user, (mentions, score) in expected.items():
        assert rows[user]["mentions"] == mentions
        assert rows[user]["score"] == pytest.approx(score, rel=5e-4)
    assert sum(r["score"] for r in rows.values()) == pytest.approx(1)


def test_mentions_in_texts(spark):
    # Made-up names.
    texts = ["@Ann and @ann, @b_1!", "mail x@ann.example _@c 9@c", "@@dora é@eve", "@ @é", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").orderBy("i")
    assert [r[0] for r in rows.select(mentioned(rows["text"])).collect()] == [
        ["ann", "b_1"], [], ["dora", "eve"], [], None]


def test_influence_solves_its_equations(spark):
    # A ring, a hub, users who mention nobody and one who only mentions themself.
    pairs = [("a", ["b"]), ("b", ["c"]), ("c", ["a"]), ("c", ["hub", "a"]), ("d", ["hub", "d"]), ("e", []), ("f", ["f"])]
    feed = spark.createDataFrame([(a.upper(), " ".join(f"@{n}" for n in names)) for a, names in pairs] + [(None, "@ghost")],
                                 "author string, text string")
    _assert_scores(influence(mention_counts(feed)), _brute_influence(pairs))
    assert influence(mention_counts(feed.limit(0))).count() == 0


def test_influence_over_the_feed(spark):
    standing = post_operators.standing_posts(read_table(spark, SF, "post_messages"), {"author": "$.user.screen_name"})
    pairs = [(r["author"].lower(), [n.lower() for n in re.findall("(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", r["text"])])
             for r in standing.where("author IS NOT NULL").collect()]
    _assert_scores(posts.influential_users(spark, SF), _brute_influence(pairs))


@pytest.mark.parametrize("busy", [0, 3, 6, 200])
def test_items_chosen_together(spark, busy):
    rng = random.Random(4)
    chosen = {p: rng.sample(range(14), rng.choice([1, 2, 4, 5, 9, 12])) for p in range(12)}
    rows = [(p, f"i{i:02}") for p, items in chosen.items() for i in items]
    found = chosen_together(spark.createDataFrame(rows + rows[::3], "who int, what string"), "who", "what", 3, busy)
    people = {}
    for p, i in rows:
        people.setdefault(i, set()).add(p)
    expected = []
    for i in people:
        others = sorted((-len(people[i] & people[o]), o) for o in people if o != i and len(people[i] & people[o]) > 1)
        expected += [(i, rank, o, -n) for rank, (n, o) in enumerate(others[:3], start=1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_one_of_two_busy_people_lists_pairs(spark, monkeypatch):
    listed, pairs = [], together._pairs
    monkeypatch.setattr(together, "_pairs", lambda rows: listed.extend(r["person"] for r in rows.collect()) or pairs(rows))
    rows = [(p, f"i{i:02}") for p, n in (("most", 40), ("some", 12)) for i in range(n)]
    found = chosen_together(spark.createDataFrame(rows, "who string, what string"), "who", "what", 20, busy=5)
    assert found.count() == 12 * 11 and {r["people"] for r in found.collect()} == {2}
    assert len(set(listed)) == 1


@pytest.mark.parametrize("automaton", [True, False])
def test_products_that_other_reviews_mention(spark, monkeypatch, automaton):
    if not automaton:
        monkeypatch.setattr(post_operators, "AUTOMATON_BYTES", 0)
    found = {r["product_title"]: r["reviews"] for r in reviews.product_mentions(spark, SF).collect()}
    latest = {}
    order = ["timestamp", "topic", "partition", "offset"]
    sent = reviews.flatten(reviews.messages(spark, SF), ["review_id", "product_title", "review_body"], keep=order)
    for r in sent.orderBy(order).collect():
        latest[r["review_id"]] = r
    latest.pop(None, None)
    expected = {}
    for title in {r["product_title"] for r in latest.values()} - {None}:
        pattern = re.compile(rf"(?<!\w){re.escape(title)}(?!\w)", re.IGNORECASE)
        n = sum(r["product_title"] != title and bool(pattern.search(r["review_body"] or "")) for r in latest.values())
        if n and re.search(r"[^\W_]", title):
            expected[title] = n
    assert found == expected and found
