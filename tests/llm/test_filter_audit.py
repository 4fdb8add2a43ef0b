import itertools
import re
from collections import defaultdict

from earshot.llm.filter_audit import SCHEMA, audit


def by_running_the_filters(docs, labels):
    """Every order run for real, filter after filter."""
    good, toxic = ({d for d, *marks in labels if marks[k] == 1} for k in (0, 1))
    facts, found = defaultdict(list), {}
    for key, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": any(c in text for c in "#$%&*|"), "E": any((t or "") == text and k < key for k, t, _ in docs)}
        facts[part or ""].append((key, fails))
    for part, rows in facts.items():
        total = defaultdict(int)
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [k for k, f in left if f[name]], [(k, f) for k, f in left if not f[name]]
                total[name] += len(gone)
                found[part, "".join(order), step] = [len(left), len(gone), sum(f[name] for _, f in rows) - len(gone), sum(f[name] and sum(f.values()) == 1 for _, f in rows),
                                                     len(good & set(gone)), len(toxic & set(gone))]
        for order in itertools.permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                found[part, "".join(order), step].append(total[name])
    return found


def test_counts_equal_a_run_of_each_order(spark):
    plain = " ".join(f"word{k}" for k in range(60))
    docs = [(1, plain, "a"), (2, plain, "b"), (3, plain, "b"), (4, "short", "a"), (5, None, None), (6, "", None), (7, "same " * 70, "a"), (8, plain.upper(), "a"),
            (9, plain + " 5%", "b"), (10, "WOW " * 49 + "$", "b"), (11, "WOW " * 49 + "$", ""), (12, " ".join("xy" for _ in range(80)), "c"), (13, plain * 900, "c")]
    labels = [(1, 1, 0), (2, 1, 1), (3, 0, 1), (8, None, 1), (9, 1, None), (10, 0, 1), (77, 1, 1)]
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, source string, part string, good int").repartition(4)
    found = audit(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert found.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert {tuple(r)[:3]: list(r)[3:] for r in found.collect()} == by_running_the_filters(docs, labels)


def test_no_documents_and_repeated_rows(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "x", "s"), (1, "x", "s"), (None, "x", "s")], "doc_id long, text string, source string")
    assert audit(docs.limit(0), labels).collect() == []
    first = audit(docs, labels).filter("filter_order = 'EABCD' and step = 1").first()
    # one row counts as the original; the rows that are labelled good and toxic count as both
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (1, 2, 1, 1)
