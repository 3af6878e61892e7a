"""Terms that give personal data away, in corpora with copies; names and addresses are made up for the test."""

from riskline.llm.privacy import find_personal_data


def test_copies_do_not_hide_a_revealing_term(spark):
    rows = [(k, f"{'plain talk ' * k} zanzibar writes from z@example.org today number {'i' * (k + 3)}")
            for k in range(3) for _ in range(10)]
    rows += [(k, f"today plain talk writes from number {k}") for k in range(3, 300)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    terms = [r.doc.text[t.start:t.end] for r in found for t in r.terms]
    assert terms == ["zanzibar"] * 30
