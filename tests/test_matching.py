"""Matched records against brute force."""

import datetime
import itertools
from collections import Counter, defaultdict

import pytest

from fixedcut.plans import cards, matching
from fixedcut.plans.hygiene import latest_delivery_of
from fixedcut.sources.feeds import FeedTables


@pytest.fixture(scope="module")
def landing(spark, sf001):
    return FeedTables(spark, sf001)


def copies_by_file(tables):
    rows = cards.card_records(tables, keep=("file_id",)).collect()
    copies = defaultdict(Counter)
    for r in rows:
        copies[r.file_id][tuple(r)[1:]] += 1
    return copies


def test_transactions_in_several_files(spark, landing):
    """Some files come a second time under another name, made up for the test."""
    again = landing.files.where("layout_id = 101").limit(3).selectExpr("file_id as old_id")
    lines = landing.lines.join(again, landing.lines.file_id == again.old_id).where("line_no % 3 > 0")
    files = landing.files.join(again, landing.files.file_id == again.old_id)
    copied = landing.holding(
        landing.files.unionByName(files.drop("old_id").selectExpr("* except (file_id, file_name)", "file_id + 5 as file_id", "'again' || file_id as file_name")),
        landing.lines.unionByName(lines.selectExpr("old_id + 5 as file_id", "line_no", "data")),
    )
    standing = {r.file_id for r in latest_delivery_of(copied.files).collect()}
    counts = defaultdict(list)
    for file_id, copies in copies_by_file(copied).items():
        for record, n in copies.items() if file_id in standing else ():
            counts[record].append(n)
    wanted = [(*k, len(n), sum(n), sum(n) - max(n)) for k, n in counts.items() if len(n) > 1]
    found = [tuple(r) for r in matching.posted_across_files_of(copied).collect()]
    assert len(found) > 10 and sorted(found, key=str) == sorted(wanted, key=str)


def edits(a, b):
    """0 for equal names, 1 for one edit, else None."""
    if a == b:
        return 0
    near = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + a[i + 1 : i + 2] + a[i : i + 1] + a[i + 2 :] for i in range(len(a) - 1)}
    if b in near or a in {b[:i] + b[i + 1 :] for i in range(len(b))}:
        return 1
    return 1 if len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1 else None


def test_holders_despite_misspelling(spark):
    """Names made up for the test."""
    names = ["Ana Maria", "ana  maria\t", "Maria, Ana", "Ana Mraia", "Ana Mariá", "Ana Mari", "Anna Maria", "Ana Maria, Dr, X",
             "A", "", "B", "AB", "BA", "\U0001f642 Oy", "O\U0001f642y", "Ana Nmria", "Aan Maria", "Ann Maraa"]
    rows = [(f"{i:02}", name, branch) for i, (name, branch) in enumerate(itertools.product(names, ("b1", "B1")))]
    plain = {}
    for acct, name, branch in rows:
        parts = name.lower().split(",")
        text = f"{parts[1]} {parts[0]}" if len(parts) == 2 else name.lower()
        plain[acct] = (branch, " ".join(text.split()))
    wanted = [
        (a, b, plain[a][0], edits(plain[a][1], plain[b][1]))
        for a, b in itertools.combinations(sorted(plain), 2)
        if plain[a][0] == plain[b][0] and edits(plain[a][1], plain[b][1]) is not None
    ]
    given = spark.createDataFrame([*rows, ("98", None, "b1"), ("99", "A", None)], "acct_no string, holder_name string, branch string")
    found = [tuple(r) for r in matching.same_holder_accounts_of(given).collect()]
    assert sorted(found) == sorted(wanted)


def test_ledger_follows_every_delivery(spark, sf001, tmp_path):
    tables = FeedTables(spark, sf001, "relay")
    copies, before, wanted = copies_by_file(tables), {}, []
    cards_only = tables.files.where(tables.files.layout_id.isin(list(cards.card_layouts(tables))))
    for f in sorted(cards_only.collect(), key=lambda f: (f.received_at, f.file_id)):
        now, last = copies.get(f.file_id, Counter()), before.get(f.file_name, Counter())
        wanted += [(f.file_id, *r, now[r] - last[r]) for r in set(now) | set(last) if now[r] != last[r]]
        before[f.file_name] = now
    early = tables.holding(tables.files.where("received_at < '2026-02-10'"), tables.lines)
    first = matching.post_deliveries(early, str(tmp_path)).count()
    for _ in range(2):
        found = [tuple(r) for r in matching.post_deliveries(tables, str(tmp_path)).collect()]
        assert sorted(found, key=str) == sorted(wanted, key=str)
    assert 0 < first < len(found) and any(r[-1] < 0 for r in found)
