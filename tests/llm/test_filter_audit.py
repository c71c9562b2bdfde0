import re
from itertools import permutations

from dossier.llm import filter_audit


def failures(texts):
    """The five conditions of every (doc_id, text), one by one."""
    out = []
    for doc_id, text in texts:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        out.append({
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t in texts)})
    return out


def replayed(rows):
    """The report by running every order over every part's documents: (part, failures, good, toxic)."""
    out = set()
    for part in {r[0] for r in rows}:
        own, steps, by_filter = [r for r in rows if r[0] == part], [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if r[1][f]], [r for r in left if not r[1][f]]
                by_filter[f] += len(gone)
                steps.append((f, (part, "".join(order), step, len(left), len(gone), sum(r[1][f] for r in own) - len(gone),
                                  sum(r[1][f] and sum(r[1].values()) == 1 for r in own), sum(r[2] for r in gone), sum(r[3] for r in gone))))
        out |= {row + (by_filter[f],) for f, row in steps}
    return out


def test_report_equals_running_every_order(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    texts = [prose, prose, prose + " #", "SHOUT " * 60, "again " * 60, None, "", " \t ", "short", prose, "x " + prose, prose.upper(), prose]
    rows = [(None if i == 12 else i, t, [None, "", "web", "book"][i % 4], "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[1]], "doc_id LONG, text STRING, source STRING, part STRING")
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, 1), (2, None, 1), (3, 0, 1), (3, 0, 1), (99, 1, 1)], "doc_id LONG, quality INT, toxic INT")
    found = {tuple(r) for r in filter_audit.audit_documents(docs, labels).collect()}
    every = rows + [rows[1]]
    good, toxic = {0, 1}, {1, 2, 3}
    told = zip(every, failures([r[:2] for r in every]), strict=True)
    assert found == replayed([(r[2] or "", fails, r[0] in good, r[0] in toxic) for r, fails in told])


def test_fields_hold_counts_beyond_32_bits():
    outcomes = filter_audit.packed_outcomes(3)
    total = (2**62) * outcomes[0b111] + (2**40) * outcomes[0b100]
    steps = filter_audit.unpacked(total, 3)
    assert steps[0].tolist() == [2**62, 0, 2**40]  # order 0, 1, 2
    assert steps[-1].tolist() == [2**62 + 2**40, 0, 0]  # order 2, 1, 0


def test_no_documents_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id LONG, text STRING, source STRING")
    labels = spark.createDataFrame([], "doc_id LONG, quality INT, toxic INT")
    assert filter_audit.audit_documents(docs, labels).count() == 0
