"""Invariants tying the quality measurements to the validation."""

from pyspark.sql import functions as F

from tillroll.operators.identity import identity_clusters
from tillroll.plans import quality_queries as QQ
from tillroll.plans import report_queries as RQ
from tillroll.plans.tables import Tables
from tillroll.sources.raw import RAW_TABLES


def counts(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_quarantine_is_raw_minus_clean(spark, small_dir):
    t = Tables(spark, small_dir)
    q = counts(QQ.run_quarantine_rows(spark, small_dir).groupBy("table_name").count(), "table_name", "count")
    for table in RAW_TABLES:
        assert q.get(table, 0) == t.raw(table).count() - t.valid(table).count()


def test_rule_counts_match_quarantine_first_rules(spark, small_dir):
    rejected = QQ.run_rejected_rows_by_rule(spark, small_dir)
    dup = counts(rejected.filter(F.col("rule") == "duplicate_id"), "table_name", "failed_rows")
    q = QQ.run_quarantine_rows(spark, small_dir).filter(F.col("first_rule") == "duplicate_id")
    assert dup == {**{t: 0 for t in RAW_TABLES}, **counts(q.groupBy("table_name").count(), "table_name", "count")}
    assert rejected.count() == 3 + 5 + 5 + 4 + 4 + 5


def test_per_file_counts_add_up(spark, small_dir):
    per_file = QQ.run_data_quality_by_file(spark, small_dir).groupBy("table_name").agg(F.sum("invalid_rows").alias("n"))
    metrics = RQ.run_data_quality_metrics(spark, small_dir).first().asDict()
    got = counts(per_file, "table_name", "n")
    assert got["customers"] == metrics["invalid_customers_records"]
    assert got["shop_orders"] == metrics["invalid_orders_records"]
    assert got["refunds"] == metrics["invalid_returns_records"]


def test_column_profile_matches_approx(spark, small_dir):
    exact = {(r.table_name, r.column_name): r.distinct_values for r in QQ.run_raw_column_profile(spark, small_dir).collect()}
    approx = {(r.table_name, r.column_name): r.approx_distinct for r in QQ.run_approx_column_profile(spark, small_dir).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v + 1e-9, k


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cid, _ in rows:
        parent.setdefault(cid, cid)
    by_key = {}
    for cid, keys in rows:
        for k in keys:
            if k in by_key:
                a, b = find(cid), find(by_key[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_key[k] = cid
    return {c: find(c) for c in parent}


def test_identity_clusters_match_union_find(spark):
    # Made-up customers: a chain linked alternately by email and phone, plus loners and odd contacts.
    rows = [
        ("c1", "n", "a@x.com", "0000000001"),
        ("c2", "n", " A@X.com ", "0000000002"),
        ("c3", "n", "b@x.com", "(000) 000-0002"),
        ("c4", "n", "b@x.com", None),
        ("c0", "n", "z@x.com", "+1 000 000 0009"),
        ("c5", "n", "bad-email", "1234"),
        ("c6", "n", None, "0000000004"),
        ("c7", "n", "c@x.com", "0000000004"),
    ]
    df = spark.createDataFrame(rows, "id string, name string, email string, phone string")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in identity_clusters(df).collect()}
    assert got["c1"] == ("c1", 4) and got["c4"] == ("c1", 4)
    assert got["c6"] == ("c6", 2) and got["c7"] == ("c6", 2)
    assert got["c0"] == ("c0", 1) and got["c5"] == ("c5", 1)


def test_identity_clusters_on_real_rows(spark, small_dir):
    import re

    customers = Tables(spark, small_dir).valid("customers")
    local = []
    for r in customers.collect():
        keys = []
        email = r.email
        if email and re.match(r"[^@]+@[^@]+\.[^@]", email):
            keys.append("e:" + email.strip().lower())
        digits = re.sub(r"[^0-9]", "", r.phone or "")
        if len(digits) == 10:
            keys.append("p:" + digits)
        local.append((r.id, keys))
    expected = _union_find(local)
    got = {r.id: r.cluster_id for r in identity_clusters(customers).collect()}
    assert got == expected


def test_one_pass_counts_equal_raw_minus_clean(spark, small_dir):
    from tillroll.operators import metrics as M

    t = Tables(spark, small_dir)
    one_pass = M.invalid_record_counts(t.all_raw).first().asDict()
    two_pass = M.data_quality_metrics(t.all_raw, t.all_valid).first().asDict()
    assert one_pass == two_pass
