"""Filter orders against running every order document by document."""

import re
from itertools import permutations

import numpy as np
import pytest

from changeflow.llm import filter_audit
from changeflow.sources.tables import read_table

WORD = re.compile("[^\x20\x09-\x0d]+")
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(docs):
    """The letters of the filters that each document fails."""
    seen, out = set(), {}
    for row in sorted(docs, key=lambda r: r.doc_id):
        text = row.text or ""
        words = WORD.findall(text)
        tests = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        out[row.doc_id] = {name for name, failed in tests.items() if failed}
    return out


def expected(docs, labels):
    fails, out = failures(docs), {}
    good = {r.doc_id for r in labels if r.quality == 1}
    toxic = {r.doc_id for r in labels if r.toxic == 1}
    for part in {r.lang or "" for r in docs}:
        own = [r.doc_id for r in docs if (r.lang or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                left -= gone
                shapley[name] += len(gone)
                redundant = sum(name in fails[i] for i in own) - len(gone)
                unique = sum(fails[i] == {name} for i in own)
                row = [len(left), len(gone), redundant, unique, len(gone & good), len(gone & toxic)]
                out[part, "".join(order), step] = row
        for (own_part, order, step), row in out.items():
            if own_part == part:
                row.append(shapley[order[step - 1]])
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_running_every_order(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    docs = read_table(spark, root, "documents").collect()
    want = expected(docs, read_table(spark, root, "labels").collect())
    rows = filter_audit.document_filter_orders(spark, root).collect()
    assert {(r.part, r.filter_order, r.step): [r[name] for name in COUNTS] for r in rows} == want
    assert len(rows) == len(want)


def test_odd_documents(spark, odd_docs):
    labels = spark.createDataFrame([(3, 1, None), (77, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    docs = odd_docs.selectExpr("doc_id", "text", "source lang", "5 fails", "6 part")
    whole = docs.where("doc_id IS NOT NULL").distinct()
    rows = filter_audit.audit_orders(filter_audit.failed_filters(docs, labels), "ABCDE", ["good", "toxic"]).collect()
    want = expected(whole.collect(), labels.collect())
    assert {(r.part, r.filter_order, r.step): [r[name] for name in COUNTS] for r in rows} == want


def test_no_documents(spark, odd_docs):
    labels = spark.createDataFrame([(3, 1, None)], "doc_id long, quality int, toxic int")
    docs = odd_docs.selectExpr("doc_id", "text", "source lang").limit(0)
    assert filter_audit.audit_orders(filter_audit.failed_filters(docs, labels), "ABCDE").collect() == []


def test_galloping_equals_set_membership():
    rng = np.random.default_rng(5)
    for most in (3, 1000, 100_000):
        for sizes in ((0, 5), (5, 0), (300, 2), (2, 3000), (4000, 4000)):
            ids, other = (np.unique(rng.integers(0, most, size)) for size in sizes)
            assert (filter_audit.held(ids, other) == np.isin(ids, other)).all()
