"""Repeated lines against brute force where many lines are variants of one template; all lines are made up."""

import random

import pytest
from pyspark.sql import functions as F

from riskline.llm import line_dedup
from riskline.llm.line_dedup import repeated_lines
from riskline.llm.privacy import find_personal_data, mask


def near(a, b, most):
    if abs(len(a) - len(b)) > most:
        return False
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1] <= most


def allowed(a, b):
    return min(2, min(len(a), len(b)) * 2 // 40)


@pytest.mark.parametrize("dense", [2, 20])
def test_variants_of_templates_repeat_like_brute_force(spark, monkeypatch, dense):
    monkeypatch.setattr(line_dedup, "DENSE_SEGMENT", dense)
    draw = random.Random(8)
    templates = ["The parcel with your order has left our warehouse this morning",
                 "Сегодня утром посылка с вашим заказом покинула наш склад", "您的订单今天早上已经离开我们的仓库正在运往您所在的城市请注意查收谢谢"]
    lines = []
    for _ in range(120):
        line = list(draw.choice(templates))
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(line))
            line[at:at + draw.randint(0, 1)] = draw.choice(["", line[at - 1], "7"])
        lines.append("".join(line))
    docs = spark.createDataFrame([(k, "\n".join(lines[k * 3:k * 3 + 3])) for k in range(40)], "doc_id int, text string")
    found = {r.id * 3 + at for r in repeated_lines(docs).collect() for at in r.repeats}
    assert found == {k for k, line in enumerate(lines)
                     if any(line == other or near(line, other, allowed(line, other)) for other in lines[:k])}


def test_revealing_terms_are_masked(spark):
    rows = [(k, f"{'plain talk ' * k} Yu writes from z@example.org today number {'i' * (k + 3)}") for k in range(6)]
    rows += [(k, f"today plain talk writes from number {k}") for k in range(6, 300)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id int, text string"))
    texts = found.select(mask(F.col("doc.text"), F.concat("entities", "terms")).alias("text")).collect()
    assert not any("Yu" in r.text or "example.org" in r.text for r in texts)
    assert sum("plain talk" in r.text for r in texts) >= 298
