import hashlib
import re
from collections import defaultdict

from listory.llm.exact_dedup import exact_duplicates


def test_groups_equal_brute_force(table):
    texts = ["a b", "ab", " a\tb ", None, "", " \n", "é b", "éb", "éb", "a\x1cb", "x" * 200_000, "x " * 200_000, "ab", "a b "]
    got = exact_duplicates(table(texts)).orderBy("doc_id").collect()
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    expected = {}
    for bare, members in groups.items():
        for _, i in members:
            expected[i] = (min(members)[1], len(members), i == min(members)[1], hashlib.sha256(bare.encode()).hexdigest())
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == expected


def test_repeated_rows_keep_one(table):
    rows = table(["a", "a", "a", "b", "b", None], ids=[1, 1, 2, None, None, None])
    got = sorted((r.text_sha256, repr(r.doc_id), r.keep_id, r.group_size, r.kept) for r in exact_duplicates(rows).collect())
    assert len(got) == 6
    assert sum(r[-1] for r in got) == 3 and {r[2:4] for r in got} == {(1, 3), (None, 2), (None, 1)}
    assert exact_duplicates(rows.limit(0)).collect() == []
