"""Text that only looks valid at first sight."""

import json
import random

from pyspark.sql import functions as F

from shoplens.functions.adlines import ad_line_fields
from shoplens.functions.lists import parse_id_list
from shoplens.operators.products import status_of


def values(spark, texts, function):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(function(F.col("t"))).collect()]


def test_a_line_break_is_no_part_of_a_number(spark):
    assert values(spark, ["1 2 3 4 5\n", "1 2 3 4 5"], lambda t: ad_line_fields(t).isNotNull()) == [False, True]
    assert values(spark, ["3\n,4"], parse_id_list) == [[4]]


def test_status_needs_exactly_one_json_object(spark):
    good = ['{"product_status": 1}', ' {"a": 2, "product_status": 0} ']
    bad = [
        "{'product_status': 1}", '{"product_status": 1} junk', '{"product_status": 1}]', "", None,
        '{"product_status": 1}{"product_status": 1}', '{"product_status": 1},{"product_status": 1}', "[]", "{}",
    ]
    assert values(spark, good + bad, status_of) == [1, 0] + [None] * len(bad)


def test_status_agrees_with_a_json_parser(spark):
    """Random texts put together from pieces of objects."""
    pieces = ['{', '}', '[', ']', '"product_status"', ':', ',', '1', '0', ' ', '"a"', '"end"', '"item"', 'null', '{"product_status": 1}']
    rng = random.Random(5)
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 7))) for _ in range(3000)]
    whole = '{"product_status": 1}'
    texts += [whole + "".join(rng.choices(pieces, k=rng.randint(1, 5))) for _ in range(2000)]
    texts += [whole + "] {}", whole + "]}", whole + ',"end":1}', whole + ',"end":1} {}', "{" + whole, '{"product_status": {"product_status": 1}}']

    def expected(text):
        try:
            value = json.loads(text, object_pairs_hook=lambda pairs: pairs and dict(reversed(pairs)) or {})
        except ValueError:
            return None
        status = value.get("product_status") if isinstance(value, dict) else None
        return status if type(status) is int else None

    found = values(spark, texts, status_of)
    assert [(t, f) for t, f in zip(texts, found) if f != expected(t) and t.count('"product_status"') < 2] == []
