from merchlink.plans.duplicates import merge_duplicate_merchants
from merchlink.plans.scoring import likely_duplicate_pairs
from merchlink.sources.tables import read_table


def test_groups_equal_a_plain_union_of_links(spark, small_dir):
    records = read_table(spark, small_dir, "merchant_records").select("source_file", "line_no", "rec_id").distinct().collect()
    group = {(r.source_file, r.line_no): (r.source_file, r.line_no) for r in records}
    links = [((p.a_source_file, p.a_line_no), (p.b_source_file, p.b_line_no)) for p in likely_duplicate_pairs(spark, small_dir).collect()]
    first = {}
    for r in records:
        links.append(((r.source_file, r.line_no), first.setdefault(r.rec_id, (r.source_file, r.line_no))))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            if (group[a], group[b]) != (low, low):
                group[a] = group[b] = low
                changed = True
    expected = {}
    for g in group.values():
        expected[g] = expected.get(g, 0) + 1
    got = merge_duplicate_merchants(spark, small_dir).collect()
    assert {(r.source_file, r.line_no): r.n_records for r in got} == expected and len(got) == len(expected)
